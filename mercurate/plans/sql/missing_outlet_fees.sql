-- Runs of unbilled months per open outlet, from a calendar laid out for each.
WITH billed AS (
    SELECT DISTINCT internal_mid, CAST(period[1:4] AS INTEGER) * 12 + CAST(period[5:6] AS INTEGER) - 1 AS m
    FROM stage_outlet_fees WHERE regexp_full_match(period, '[0-9]{4}(0[1-9]|1[0-2])')
),
span AS (SELECT MIN(m) AS oldest, MAX(m) AS newest FROM billed),
outlets AS (
    SELECT a.internal_mid, COALESCE((SELECT MIN(m) FROM billed b WHERE b.internal_mid = a.internal_mid), span.oldest) AS since, span.newest
    FROM account_attributes a, span
    WHERE a.account_type IN ('OUT', 'SING') AND a.open_closed = 'Open' AND a.test_account = FALSE
),
calendar AS (SELECT internal_mid, UNNEST(range(since, newest + 1)) AS m FROM outlets),
gaps AS (SELECT internal_mid, m, m - ROW_NUMBER() OVER (PARTITION BY internal_mid ORDER BY m) AS run
         FROM calendar ANTI JOIN billed USING (internal_mid, m)),
runs AS (SELECT internal_mid, MIN(m) AS f, MAX(m) AS l FROM gaps GROUP BY internal_mid, run)
SELECT internal_mid, printf('%04d%02d', f // 12, f % 12 + 1), printf('%04d%02d', l // 12, l % 12 + 1), l - f + 1,
       CASE WHEN EXISTS (SELECT 1 FROM billed b WHERE b.internal_mid = runs.internal_mid)
            THEN printf('%04d%02d', (f - 1) // 12, (f - 1) % 12 + 1) END
FROM runs
