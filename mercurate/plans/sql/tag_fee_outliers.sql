-- Stored fees with the usual range of their fee code.
WITH quartiles AS (
    SELECT fee_id, quantile_disc(fee_value, 0.25) AS q1, quantile_disc(fee_value, 0.75) AS q3
    FROM stage_outlet_fees WHERE fee_value IS NOT NULL GROUP BY fee_id
),
bounds AS (SELECT fee_id, q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high FROM quartiles)
SELECT s.internal_mid, s.period, s.fee_id, s.fee_value, b.low, b.high,
       CASE WHEN s.fee_value < b.low THEN 'low' WHEN s.fee_value > b.high THEN 'high' END
FROM stage_outlet_fees s LEFT JOIN bounds b ON b.fee_id = s.fee_id
