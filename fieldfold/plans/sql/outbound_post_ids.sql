SELECT session_id FROM $outbound_posts
