, pairs AS (
  SELECT DISTINCT dt_folder, uid, json_extract_string(line, '$.platform') AS platform
  FROM ids WHERE valid AND uid IS NOT NULL
), users AS (
  SELECT user_pseudo_id AS uid,
         count(*) FILTER (WHERE is_paid_user) AS n_true,
         count(*) FILTER (WHERE NOT is_paid_user) AS n_false
  FROM app_users WHERE user_pseudo_id IS NOT NULL GROUP BY 1
)
SELECT strptime(p.dt_folder, '%Y%m%d')::DATE AS dt, p.platform, count(*) AS active_users,
       coalesce(sum(u.n_true), 0) AS paid_users, coalesce(sum(u.n_false), 0) AS free_to_play_users
FROM pairs p LEFT JOIN users u ON p.uid = u.uid
GROUP BY 1, 2
