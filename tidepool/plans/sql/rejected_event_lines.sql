, typed AS (
  SELECT *, CASE WHEN valid THEN json_type(line, '$.user_pseudo_id') END AS uid_type FROM ids
)
SELECT object_name, line_no, dt_folder,
       CASE WHEN regexp_matches(line, '^\s*$') THEN 'blank'
            WHEN NOT valid THEN 'malformed'
            WHEN uid IS NULL THEN 'missing_user'
            WHEN uid_type <> 'VARCHAR' THEN 'bad_user_type' END AS reason
FROM typed
WHERE regexp_matches(line, '^\s*$') OR NOT valid OR uid IS NULL OR uid_type <> 'VARCHAR'
