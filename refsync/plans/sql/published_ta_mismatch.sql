SELECT p.code AS meshblock, p.ta_code AS layer_ta_code, c.ta_code AS concordance_ta_code
FROM mb_prod p JOIN concordance_history c ON c.meshblock = p.code AND c.rev_expired IS NULL
WHERE p.ta_code IS DISTINCT FROM c.ta_code
