, firsts AS (
  SELECT dt_folder, uid, min(landed_at) AS first_landed FROM ids WHERE valid AND uid IS NOT NULL GROUP BY 1, 2
), runs AS (
  SELECT run_id, logical_date, started_at, strftime(logical_date, '%Y%m%d') AS folder
  FROM run_requests WHERE state = 'success'
  QUALIFY row_number() OVER (PARTITION BY logical_date ORDER BY started_at DESC) = 1
), per_run AS (
  SELECT r.run_id,
         count(*) FILTER (WHERE u.is_paid_user) AS paid_users,
         count(*) FILTER (WHERE NOT u.is_paid_user) AS free_to_play_users
  FROM runs r JOIN firsts f ON f.dt_folder = r.folder AND f.first_landed <= r.started_at
  JOIN app_users u ON f.uid = u.user_pseudo_id
  GROUP BY r.run_id
)
SELECT r.logical_date AS dt, coalesce(p.paid_users, 0) AS paid_users,
       coalesce(p.free_to_play_users, 0) AS free_to_play_users, r.run_id AS last_run_id
FROM runs r LEFT JOIN per_run p ON r.run_id = p.run_id
