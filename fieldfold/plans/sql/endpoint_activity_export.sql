SELECT session_id, v['sessionid'] AS sessionid, v['event.time'] AS event_time, v['alias.host'] AS alias_host,
    v['user.src'] AS user_src, v['directory.src'] AS directory_src, v['filename.src'] AS filename_src,
    v['param.src'] AS param_src, v['action'] AS action, v['directory.dst'] AS directory_dst,
    v['filename.dst'] AS filename_dst, v['param.dst'] AS param_dst, v['checksum.src'] AS checksum_src,
    v['checksum.dst'] AS checksum_dst
FROM $sessions
WHERE session_id IN (SELECT session_id FROM meta_fields WHERE meta_key = 'device.type' AND meta_value = 'endpoint')
    AND session_id IN (SELECT session_id FROM meta_fields WHERE meta_key = 'action' AND meta_value IS NOT NULL)
