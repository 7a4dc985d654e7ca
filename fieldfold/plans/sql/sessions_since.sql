SELECT DISTINCT session_id FROM $records WHERE meta_key = 'time' AND epoch_seconds >= 1577836800
