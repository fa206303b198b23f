, pairs AS (SELECT DISTINCT dt_folder, uid FROM ids WHERE valid AND uid IS NOT NULL),
counts AS (
  SELECT dt_folder,
         count(*) FILTER (WHERE u.is_paid_user) AS paid_users,
         count(*) FILTER (WHERE NOT u.is_paid_user) AS free_to_play_users
  FROM pairs p JOIN app_users u ON p.uid = u.user_pseudo_id GROUP BY 1
), folders AS (SELECT DISTINCT dt_folder FROM event_lines)
SELECT strptime(f.dt_folder, '%Y%m%d')::DATE AS dt, coalesce(c.paid_users, 0) AS paid_users,
       coalesce(c.free_to_play_users, 0) AS free_to_play_users
FROM folders f LEFT JOIN counts c ON f.dt_folder = c.dt_folder
