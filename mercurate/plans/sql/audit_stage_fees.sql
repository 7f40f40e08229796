-- Stored fees that are missing, unexplained or different from the raw history.
WITH expected AS (
    SELECT internal_mid, period, fee_id, fee_value FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY internal_mid, period, fee_id
                  ORDER BY meta_insert_timestamp DESC, fee_value DESC NULLS LAST, meta_file_name DESC) AS rn
        FROM raw_outlet_fees
        WHERE internal_mid IS NOT NULL AND period IS NOT NULL AND fee_id IS NOT NULL AND meta_insert_timestamp IS NOT NULL
    ) r WHERE rn = 1
)
SELECT e.internal_mid, e.period, e.fee_id, 'missing', e.fee_value, NULL
FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM stage_outlet_fees s WHERE s.internal_mid = e.internal_mid AND s.period = e.period AND s.fee_id = e.fee_id)
UNION ALL
SELECT s.internal_mid, s.period, s.fee_id, CASE WHEN e.fee_id IS NULL THEN 'unexpected' ELSE 'different' END, e.fee_value, s.fee_value
FROM stage_outlet_fees s LEFT JOIN expected e ON s.internal_mid = e.internal_mid AND s.period = e.period AND s.fee_id = e.fee_id
WHERE e.fee_id IS NULL OR e.fee_value IS DISTINCT FROM s.fee_value
