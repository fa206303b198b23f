, last AS (
  SELECT logical_date, strftime(logical_date, '%Y%m%d') AS folder, max(started_at) AS counted_at
  FROM run_requests WHERE state = 'success' GROUP BY 1, 2
), late AS (
  SELECT l.logical_date, l.folder, count(DISTINCT e.object_name) AS late_files
  FROM last l JOIN event_lines e ON e.dt_folder = l.folder AND e.landed_at > l.counted_at
  GROUP BY 1, 2
), pairs AS (SELECT DISTINCT dt_folder, uid FROM ids WHERE valid AND uid IS NOT NULL),
counts AS (
  SELECT dt_folder,
         count(*) FILTER (WHERE u.is_paid_user) AS paid_users,
         count(*) FILTER (WHERE NOT u.is_paid_user) AS free_to_play_users
  FROM pairs p JOIN app_users u ON p.uid = u.user_pseudo_id GROUP BY 1
)
SELECT l.logical_date AS dt, l.late_files, coalesce(c.paid_users, 0) AS paid_users,
       coalesce(c.free_to_play_users, 0) AS free_to_play_users
FROM late l LEFT JOIN counts c ON c.dt_folder = l.folder
