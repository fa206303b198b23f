SELECT user_pseudo_id, is_paid_user FROM app_users
