, active AS (SELECT DISTINCT uid FROM ids WHERE dt_folder = '20240315' AND valid AND uid IS NOT NULL)
SELECT DATE '2024-03-15' AS dt,
       count(*) FILTER (WHERE u.is_paid_user) AS paid_users,
       count(*) FILTER (WHERE NOT u.is_paid_user) AS free_to_play_users
FROM active a JOIN app_users u ON a.uid = u.user_pseudo_id
