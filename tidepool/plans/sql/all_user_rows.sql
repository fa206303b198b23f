SELECT * FROM app_users
