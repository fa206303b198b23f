, pairs AS (SELECT DISTINCT dt_folder, uid FROM ids WHERE valid AND uid IS NOT NULL),
counts AS (
  SELECT strptime(dt_folder, '%Y%m%d')::DATE AS dt,
         count(*) FILTER (WHERE u.is_paid_user) AS paid_users,
         count(*) FILTER (WHERE NOT u.is_paid_user) AS free_to_play_users
  FROM pairs p JOIN app_users u ON p.uid = u.user_pseudo_id GROUP BY 1
), days AS (SELECT unnest(generate_series(DATE '2024-03-01', DATE '2024-03-31', INTERVAL 1 DAY))::DATE AS dt)
SELECT d.dt, coalesce(c.paid_users, 0) AS paid_users, coalesce(c.free_to_play_users, 0) AS free_to_play_users
FROM days d LEFT JOIN counts c ON d.dt = c.dt
