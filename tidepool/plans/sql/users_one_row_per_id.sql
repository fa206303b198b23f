SELECT user_pseudo_id,
       CASE WHEN bool_or(is_paid_user) THEN true WHEN bool_or(NOT is_paid_user) THEN false END AS is_paid_user,
       count(*) AS copies,
       min(first_open_at) AS first_open_at
FROM app_users WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id
