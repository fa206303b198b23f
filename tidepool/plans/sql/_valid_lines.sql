-- Shared prefix: every event line with its validity and top-level id as text.
WITH lines AS (
  SELECT object_name, line_no, dt_folder, landed_at, line,
         CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS valid
  FROM event_lines
), ids AS (
  SELECT *, CASE WHEN valid THEN json_extract_string(line, '$.user_pseudo_id') END AS uid
  FROM lines
)
