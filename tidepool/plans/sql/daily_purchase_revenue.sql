, purchases AS (
  SELECT DISTINCT dt_folder, line FROM ids
  WHERE valid AND json_extract_string(line, '$.event_name') = 'purchase'
)
SELECT strptime(dt_folder, '%Y%m%d')::DATE AS dt,
       json_extract_string(line, '$.event_params.currency') AS currency,
       count(*) AS purchases,
       sum(TRY_CAST(json_extract_string(line, '$.event_params.value') AS DOUBLE)) AS revenue
FROM purchases GROUP BY 1, 2
