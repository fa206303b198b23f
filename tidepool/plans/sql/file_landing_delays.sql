WITH files AS (
  SELECT dt_folder, object_name, min(landed_at) AS landed_at FROM event_lines GROUP BY 1, 2
), timed AS (
  SELECT dt_folder,
         date_diff('microsecond', (strptime(dt_folder, '%Y%m%d')::DATE + 1)::TIMESTAMP, landed_at) / 3600000000.0 AS hours
  FROM files
)
SELECT strptime(dt_folder, '%Y%m%d')::DATE AS dt, count(*) AS files,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.95) AS p95_hours, max(hours) AS max_hours
FROM timed GROUP BY dt_folder
