SELECT * FROM app_users WHERE is_paid_user
