SELECT count(*) FILTER (WHERE is_paid_user) AS paid_users,
       count(*) FILTER (WHERE is_paid_user IS NOT TRUE) AS free_to_play_users
FROM app_users
