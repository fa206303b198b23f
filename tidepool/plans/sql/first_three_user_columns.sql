SELECT user_pseudo_id, is_paid_user, first_open_at FROM app_users
