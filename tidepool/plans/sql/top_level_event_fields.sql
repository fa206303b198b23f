SELECT object_name, line_no, valid, uid AS user_pseudo_id,
       CASE WHEN valid THEN json_extract_string(line, '$.event_name') END AS event_name
FROM ids
