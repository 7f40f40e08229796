-- Own and total fees per account and period, over every pair of an account and one it belongs to.
WITH RECURSIVE fees AS (
    SELECT internal_mid, period, SUM(fee_value) AS fees
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY internal_mid, period, fee_id
                    ORDER BY update_timestamp DESC, fee_value DESC NULLS LAST) AS rn FROM stage_outlet_fees) f
    WHERE rn = 1 GROUP BY internal_mid, period
),
below(id, above) AS (
    SELECT DISTINCT internal_mid, internal_mid FROM (SELECT internal_mid FROM fees UNION ALL SELECT internal_mid FROM account_attributes) i
    UNION
    SELECT b.id, p.internal_mid
    FROM below b JOIN account_attributes a ON a.internal_mid = b.above JOIN account_attributes p ON p.internal_mid = a.parent_internal_mid
)
SELECT b.above, f.period, COALESCE(SUM(f.fees) FILTER (b.above = b.id), 0), COALESCE(SUM(f.fees), 0), COUNT(*)
FROM fees f JOIN below b ON b.id = f.internal_mid
GROUP BY b.above, f.period
