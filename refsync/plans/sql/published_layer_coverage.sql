WITH g AS (SELECT DISTINCT code AS meshblock FROM mb_prod),
c AS (SELECT DISTINCT meshblock FROM concordance_history WHERE rev_expired IS NULL AND meshblock IS NOT NULL)
SELECT meshblock, 'concordance' AS missing_from FROM (SELECT * FROM g EXCEPT SELECT * FROM c)
UNION ALL
SELECT meshblock, 'geometry' FROM (SELECT * FROM c EXCEPT SELECT * FROM g)
