, active AS (SELECT DISTINCT uid FROM ids WHERE valid AND uid IS NOT NULL)
SELECT a.uid AS user_pseudo_id, u.is_paid_user FROM active a JOIN app_users u ON a.uid = u.user_pseudo_id
