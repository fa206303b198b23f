, active AS (SELECT DISTINCT uid FROM ids WHERE dt_folder = '20240315' AND valid AND uid IS NOT NULL)
SELECT '2024-03-15' AS dt, u.is_paid_user, count(*) AS users
FROM active a JOIN app_users u ON a.uid = u.user_pseudo_id
WHERE u.is_paid_user IS NOT NULL
GROUP BY u.is_paid_user
