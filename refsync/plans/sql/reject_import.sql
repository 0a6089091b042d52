SELECT 'meshblock' AS layer, 'BLANK' AS status, (SELECT count(*) FROM mb_prod) AS dest_rows, NULL::BIGINT AS staged_rows
UNION ALL SELECT 'concordance', 'BLANK', (SELECT count(*) FROM concordance_history WHERE rev_expired IS NULL), NULL
UNION ALL SELECT 'territorial_authority', 'BLANK', 0, NULL
