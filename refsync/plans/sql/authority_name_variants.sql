SELECT delivery_file, ta_code, list_sort(list(DISTINCT ta_name)) AS names, count(*) AS lines
FROM concordance_drops WHERE ta_code IS NOT NULL AND ta_name IS NOT NULL
GROUP BY delivery_file, ta_code HAVING count(DISTINCT ta_name) > 1
