-- Fees, P&L value and billed accounts per merchant and period.
WITH fees AS (
    SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY internal_mid, period, fee_id
                             ORDER BY update_timestamp DESC, fee_value DESC NULLS LAST) AS rn FROM stage_outlet_fees) f WHERE rn = 1
),
stored AS (
    SELECT internal_mid, period, fee_value, NULL AS value, internal_mid AS billed FROM fees
    UNION ALL
    SELECT internal_mid, period, NULL, value, NULL FROM (SELECT DISTINCT internal_mid, period, value FROM stage_pl_history) p
)
SELECT a.merchant_internal_mid, s.period, SUM(s.fee_value), SUM(s.value), COUNT(DISTINCT s.billed)
FROM stored s LEFT JOIN account_attributes a ON a.internal_mid = s.internal_mid
GROUP BY a.merchant_internal_mid, s.period
