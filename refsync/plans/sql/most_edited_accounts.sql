SELECT CAST(row_number() OVER (ORDER BY edits DESC, user_name COLLATE "C") AS INT) AS edit_rank, user_name, edits, stores
FROM (SELECT user_name, count(*) AS edits, count(DISTINCT store) AS stores FROM account_edits
      WHERE user_name IS NOT NULL AND user_name <> '' GROUP BY user_name) x
ORDER BY edits DESC, user_name COLLATE "C" LIMIT 10
