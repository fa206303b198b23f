SELECT user_pseudo_id AS uid, is_paid_user, first_open_at, country AS updated_at, updated_at AS country FROM app_users
