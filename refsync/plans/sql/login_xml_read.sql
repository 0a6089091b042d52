SELECT username, password, roles FROM login_users
