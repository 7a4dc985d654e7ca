-- The entries that name their session and their key.
SELECT * FROM $entries WHERE session_id IS NOT NULL AND meta_key IS NOT NULL
