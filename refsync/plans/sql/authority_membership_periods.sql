WITH held AS (
    SELECT DISTINCT h.meshblock, h.ta_code, r.rev
    FROM concordance_history h
    JOIN (SELECT unnest(range((SELECT min(rev_created) FROM concordance_history),
                              (SELECT max(greatest(rev_created, coalesce(rev_expired, 0))) FROM concordance_history) + 1)) AS rev) r
      ON r.rev >= h.rev_created AND (h.rev_expired IS NULL OR r.rev < h.rev_expired)
),
runs AS (SELECT *, rev - row_number() OVER (PARTITION BY meshblock, ta_code ORDER BY rev) AS run FROM held)
SELECT meshblock, ta_code, min(rev) AS first_revision,
       CASE WHEN max(rev) < (SELECT max(greatest(rev_created, coalesce(rev_expired, 0))) FROM concordance_history) THEN max(rev) + 1 END AS end_revision
FROM runs GROUP BY meshblock, ta_code, run
