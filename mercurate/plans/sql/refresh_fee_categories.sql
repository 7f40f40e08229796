-- Stage fees with categories re-read from the reduced dimension.
WITH dim AS (
    SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY fee_id ORDER BY rate_fee_category_l1 ASC NULLS LAST,
                   rate_fee_category_l2 ASC NULLS LAST, fee_category_l3 ASC NULLS LAST) AS rn
                   FROM fee_categories) d WHERE rn = 1
)
SELECT s.internal_mid, s.period, s.fee_id, s.fee_value,
       CASE WHEN d.fee_id IS NULL THEN s.fee_category_l1 ELSE d.rate_fee_category_l1 END,
       CASE WHEN d.fee_id IS NULL THEN s.fee_category_l2 ELSE d.rate_fee_category_l2 END,
       CASE WHEN d.fee_id IS NULL THEN s.fee_category_l3 ELSE d.fee_category_l3 END,
       s.insert_timestamp, s.update_timestamp
FROM stage_outlet_fees s LEFT JOIN dim d ON d.fee_id = s.fee_id
