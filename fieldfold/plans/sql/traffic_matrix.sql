SELECT v['ip.src'] AS ip_src, v['ip.dst'] AS ip_dst, v['service'] AS service, count(*) AS session_count,
    sum(CASE WHEN regexp_full_match(v['size'], '[0-9]{1,12}') THEN v['size']::BIGINT ELSE 0 END)::BIGINT AS total_bytes
FROM $sessions
WHERE ip_src IS NOT NULL AND ip_dst IS NOT NULL AND service IS NOT NULL
GROUP BY ALL
