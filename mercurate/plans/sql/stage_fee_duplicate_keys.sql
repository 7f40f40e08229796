-- Fee keys stored more than once.
SELECT internal_mid, period, fee_id, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE CAST(insert_timestamp AS DATE) <= DATE '2024-07-01') AS n_dated
FROM stage_outlet_fees
GROUP BY internal_mid, period, fee_id
HAVING COUNT(*) >= 2
