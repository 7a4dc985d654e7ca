SELECT session_id, v['sessionid'] AS sessionid, v['time'] AS time, v['ip.src'] AS ip_src,
    v['direction'] AS direction, v['service'] AS service, v['action'] AS action, v['extension'] AS extension,
    v['alias.host'] AS alias_host, v['device.type'] AS device_type, v['user.src'] AS user_src
FROM $sessions
