-- Stored P&L after upserting the newest raw value per key.
WITH src AS (
    SELECT internal_mid, period, value
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY internal_mid, period
                 ORDER BY meta_insert_timestamp DESC NULLS LAST, value DESC NULLS LAST, meta_file_name DESC) AS rn
          FROM raw_pl_history) r
    WHERE rn = 1
)
SELECT s.internal_mid, s.period, CASE WHEN src.internal_mid IS NULL THEN s.value ELSE src.value END
FROM stage_pl_history s LEFT JOIN src ON src.internal_mid = s.internal_mid AND src.period = s.period
UNION ALL
SELECT src.* FROM src
WHERE NOT EXISTS (SELECT 1 FROM stage_pl_history s WHERE s.internal_mid = src.internal_mid AND s.period = src.period)
