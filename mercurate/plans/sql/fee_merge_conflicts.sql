-- Stage rows that two or more distinct newest-day source rows would update.
WITH src AS (
    SELECT DISTINCT r.*, d.rate_fee_category_l1, d.rate_fee_category_l2, d.fee_category_l3
    FROM raw_outlet_fees r LEFT JOIN fee_categories d ON d.fee_id = r.fee_id
    WHERE CAST(r.meta_insert_timestamp AS DATE) = (SELECT CAST(MAX(meta_insert_timestamp) AS DATE) FROM raw_outlet_fees)
      AND r.internal_mid IS NOT NULL AND r.period IS NOT NULL AND r.fee_id IS NOT NULL
)
SELECT s.internal_mid, s.period, s.fee_id, s.insert_timestamp, COUNT(*) AS n_sources
FROM (SELECT *, ROW_NUMBER() OVER () AS row_id FROM stage_outlet_fees) s
JOIN src ON src.internal_mid = s.internal_mid AND src.period = s.period AND src.fee_id = s.fee_id
WHERE CAST(s.insert_timestamp AS DATE) <= DATE '2024-07-01'
GROUP BY s.row_id, s.internal_mid, s.period, s.fee_id, s.insert_timestamp
HAVING COUNT(*) >= 2
