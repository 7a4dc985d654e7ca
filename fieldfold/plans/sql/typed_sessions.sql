WITH typed AS (
    SELECT session_id, v, make_timestamp(t * 1000000) AS session_time,
        CASE WHEN regexp_full_match(v['service'], '[0-9]{1,18}') THEN v['service']::BIGINT END AS service,
        CASE WHEN regexp_full_match(v['tcp.dstport'], '[0-9]{1,18}') THEN v['tcp.dstport']::BIGINT END AS tcp_dstport,
        CASE WHEN regexp_full_match(v['size'], '[0-9]{1,18}') THEN v['size']::BIGINT END AS size_bytes
    FROM $sessions
)
SELECT * EXCLUDE (v),
    list_filter([
        CASE WHEN v['service'] IS NOT NULL AND service IS NULL THEN 'service' END,
        CASE WHEN v['size'] IS NOT NULL AND size_bytes IS NULL THEN 'size' END,
        CASE WHEN v['tcp.dstport'] IS NOT NULL AND tcp_dstport IS NULL THEN 'tcp.dstport' END,
        CASE WHEN v['time'] IS NOT NULL AND session_time IS NULL THEN 'time' END
    ], lambda k: k IS NOT NULL) AS bad_keys
FROM typed
