-- Stage fees after rule-based curation of all raw rows, run at 2024-07-01 00:00:00.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY internal_mid, period, fee_id
              ORDER BY meta_insert_timestamp DESC NULLS LAST, fee_value DESC NULLS LAST, meta_file_name DESC) AS rn
    FROM raw_outlet_fees
    WHERE internal_mid IS NOT NULL AND period IS NOT NULL AND fee_id IS NOT NULL
),
incoming AS (
    SELECT internal_mid, period, fee_id, fee_value,
           CASE WHEN fee_id = 8 THEN 'Repeatable' WHEN fee_id = 369 THEN 'Non-Repeatable'
                WHEN fee_id IN (23379, 27917, 28046, 28279, 28525, 29542) THEN 'Repeatable' END AS l1,
           CASE WHEN fee_id IN (8, 369, 23379, 27917, 28046, 28279, 28525, 29542) THEN 'Chargebacks' END AS l2,
           CASE WHEN fee_id = 8 THEN 'Fees_Chargebacks' WHEN fee_id = 369 THEN 'Fees_ChargebacksSuspense'
                WHEN fee_id IN (23379, 27917, 28046, 28279, 28525, 29542) THEN 'Fees_MerchChargeback' END AS l3
    FROM ranked WHERE rn = 1
)
SELECT s.internal_mid, s.period, s.fee_id,
       CASE WHEN i.internal_mid IS NULL THEN s.fee_value ELSE i.fee_value END,
       CASE WHEN i.internal_mid IS NULL THEN s.fee_category_l1 ELSE i.l1 END,
       CASE WHEN i.internal_mid IS NULL THEN s.fee_category_l2 ELSE i.l2 END,
       CASE WHEN i.internal_mid IS NULL THEN s.fee_category_l3 ELSE i.l3 END,
       s.insert_timestamp,
       CASE WHEN i.internal_mid IS NULL THEN s.update_timestamp ELSE TIMESTAMP '2024-07-01 00:00:00' END
FROM stage_outlet_fees s
LEFT JOIN incoming i ON i.internal_mid = s.internal_mid AND i.period = s.period AND i.fee_id = s.fee_id
UNION ALL
SELECT i.internal_mid, i.period, i.fee_id, i.fee_value, i.l1, i.l2, i.l3,
       TIMESTAMP '2024-07-01 00:00:00', TIMESTAMP '2024-07-01 00:00:00'
FROM incoming i
WHERE NOT EXISTS (SELECT 1 FROM stage_outlet_fees s
                  WHERE s.internal_mid = i.internal_mid AND s.period = i.period AND s.fee_id = i.fee_id)
