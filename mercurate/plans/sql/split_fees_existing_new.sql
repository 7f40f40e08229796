-- Valid raw fee rows routed by whether the stage holds their key.
SELECT r.internal_mid, r.period, r.fee_id, r.fee_value, r.meta_insert_timestamp,
       CASE WHEN EXISTS (SELECT 1 FROM stage_outlet_fees s WHERE s.internal_mid = r.internal_mid
                         AND s.period = r.period AND s.fee_id = r.fee_id) THEN 'existing' ELSE 'new' END AS route
FROM raw_outlet_fees r
WHERE r.internal_mid IS NOT NULL AND r.period IS NOT NULL AND r.fee_id IS NOT NULL
