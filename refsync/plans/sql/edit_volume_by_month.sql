SELECT CAST(date_trunc('month', timezone('UTC', requested_at)) AS DATE) AS edit_month, store, action, count(*) AS edits,
       count(DISTINCT user_name) AS accounts
FROM account_edits GROUP BY ALL
