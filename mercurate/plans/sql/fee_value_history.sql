-- Every value a fee ever had and when it was valid.
WITH loaded AS (
    SELECT internal_mid, period, fee_id, meta_insert_timestamp AS ts, MAX(fee_value) AS v
    FROM raw_outlet_fees
    WHERE internal_mid IS NOT NULL AND period IS NOT NULL AND fee_id IS NOT NULL AND meta_insert_timestamp IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, LAG(v) OVER w AS before, ROW_NUMBER() OVER w AS n FROM loaded
    WINDOW w AS (PARTITION BY internal_mid, period, fee_id ORDER BY ts)
)
SELECT internal_mid, period, fee_id, v, ts, LEAD(ts) OVER (PARTITION BY internal_mid, period, fee_id ORDER BY ts)
FROM compared WHERE n = 1 OR v IS DISTINCT FROM before
