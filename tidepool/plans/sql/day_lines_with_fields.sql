SELECT object_name, line_no, DATE '2024-03-15' AS dt, uid AS user_pseudo_id,
       CASE WHEN valid THEN json_extract_string(line, '$.event_name') END AS event_name,
       CASE WHEN valid THEN TRY_CAST(json_extract_string(line, '$.event_timestamp') AS BIGINT) END AS event_timestamp,
       NOT valid AS corrupt
FROM ids
WHERE dt_folder = '20240315' AND NOT regexp_matches(line, '^\s*$')
