SELECT edit_id, requested_at, store, action, user_name, password, roles, email, organisation, role
FROM (SELECT *, row_number() OVER (PARTITION BY store, user_name ORDER BY requested_at DESC, edit_id DESC) AS rn
      FROM account_edits WHERE user_name IS NOT NULL AND user_name <> '') x WHERE rn = 1
