SELECT * FROM exported_users
