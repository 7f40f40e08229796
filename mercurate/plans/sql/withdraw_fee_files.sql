-- Fees whose value changes without the files of June 2024.
WITH valid AS (
    SELECT *, COALESCE(starts_with(meta_file_name, 'CN_OUTLET_FEES_202406'), FALSE) AS withdrawn FROM raw_outlet_fees
    WHERE internal_mid IS NOT NULL AND period IS NOT NULL AND fee_id IS NOT NULL AND meta_insert_timestamp IS NOT NULL
),
before AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY internal_mid, period, fee_id
              ORDER BY meta_insert_timestamp DESC, fee_value DESC NULLS LAST, meta_file_name DESC) AS rn FROM valid
),
after AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY internal_mid, period, fee_id
              ORDER BY meta_insert_timestamp DESC, fee_value DESC NULLS LAST, meta_file_name DESC) AS rn FROM valid WHERE NOT withdrawn
)
SELECT b.internal_mid, b.period, b.fee_id, CASE WHEN a.rn IS NULL THEN 'removed' ELSE 'restored' END, b.fee_value, a.fee_value
FROM before b LEFT JOIN after a ON a.internal_mid = b.internal_mid AND a.period = b.period AND a.fee_id = b.fee_id AND a.rn = 1
WHERE b.rn = 1 AND (a.rn IS NULL OR a.fee_value IS DISTINCT FROM b.fee_value)
