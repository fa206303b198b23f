SELECT * FROM app_users
ORDER BY user_pseudo_id ASC NULLS FIRST, is_paid_user ASC NULLS FIRST, first_open_at ASC NULLS FIRST,
         country ASC NULLS FIRST, updated_at ASC NULLS FIRST
LIMIT 5
