-- Average monthly fees of each merchant before and after the month of its latest rate change.
WITH changes AS (
    SELECT merchant_internal_mid AS m, MAX(CAST(last_msc_rate_change_date AS DATE)) AS day FROM account_attributes
    WHERE open_closed = 'Open' AND test_account = FALSE AND last_msc_rate_change_date IS NOT NULL AND merchant_internal_mid IS NOT NULL
    GROUP BY 1
),
fees AS (
    SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY internal_mid, period, fee_id
                             ORDER BY update_timestamp DESC, fee_value DESC NULLS LAST) AS rn FROM stage_outlet_fees) f WHERE rn = 1
),
monthly AS (
    SELECT a.merchant_internal_mid AS m, f.period, SUM(f.fee_value) AS total
    FROM fees f JOIN account_attributes a ON a.internal_mid = f.internal_mid
    WHERE regexp_full_match(f.period, '[0-9]{4}(0[1-9]|1[0-2])') GROUP BY 1, 2 HAVING SUM(f.fee_value) IS NOT NULL
),
sides AS (
    SELECT c.m, c.day, COUNT(total) FILTER (period < strftime(day, '%Y%m')) AS nb, SUM(total) FILTER (period < strftime(day, '%Y%m')) AS sb,
           COUNT(total) FILTER (period > strftime(day, '%Y%m')) AS na, SUM(total) FILTER (period > strftime(day, '%Y%m')) AS sa
    FROM changes c LEFT JOIN monthly f ON f.m = c.m GROUP BY 1, 2
)
SELECT m, day, nb, CAST(sb AS DOUBLE) / NULLIF(nb, 0), na, CAST(sa AS DOUBLE) / NULLIF(na, 0),
       (CAST(sa AS DOUBLE) / NULLIF(na, 0)) / NULLIF(CAST(sb AS DOUBLE) / NULLIF(nb, 0), 0)
FROM sides
