SELECT is_paid_user, count(*) AS users FROM app_users GROUP BY is_paid_user
