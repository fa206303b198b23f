SELECT u.* FROM app_users u WHERE u.user_pseudo_id IN (SELECT uid FROM ids WHERE valid AND uid IS NOT NULL)
