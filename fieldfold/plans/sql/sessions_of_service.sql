SELECT DISTINCT session_id FROM $records WHERE meta_key = 'service' AND number = 80
