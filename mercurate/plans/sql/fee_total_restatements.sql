-- Each period's fee total after every day on which it was loaded, from the values valid at the end of that day.
WITH loaded AS (
    SELECT internal_mid, period, fee_id, meta_insert_timestamp AS ts, MAX(fee_value) AS v
    FROM raw_outlet_fees
    WHERE internal_mid IS NOT NULL AND period IS NOT NULL AND fee_id IS NOT NULL AND meta_insert_timestamp IS NOT NULL
    GROUP BY ALL
),
days AS (SELECT DISTINCT period, CAST(ts AS DATE) AS load_day FROM loaded),
at_end AS (
    SELECT d.period, d.load_day, l.internal_mid, l.fee_id,
           ARG_MAX(ROW(l.v), l.ts) AS v, MIN(CAST(l.ts AS DATE)) AS first_day,
           ARG_MAX(ROW(l.v), l.ts) FILTER (CAST(l.ts AS DATE) < d.load_day) AS before
    FROM days d JOIN loaded l ON l.period = d.period AND CAST(l.ts AS DATE) <= d.load_day
    GROUP BY ALL
)
SELECT period, load_day, COUNT(*) FILTER (first_day = load_day),
       COUNT(*) FILTER (first_day < load_day AND v[1] IS DISTINCT FROM before[1]),
       COALESCE(SUM(v[1]), 0), COALESCE(SUM(v[1]), 0) - COALESCE(SUM(before[1]), 0)
FROM at_end GROUP BY period, load_day
