"""Models trained on session data, using either MLlib or aggregations and joins."""
