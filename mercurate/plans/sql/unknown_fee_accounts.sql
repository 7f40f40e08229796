-- Outlet ids of raw loads that are not accounts today.
SELECT internal_mid, COUNT(*) AS n_rows
FROM raw_outlet_fees
WHERE internal_mid IS NOT NULL AND internal_mid NOT IN (SELECT internal_mid FROM account_attributes)
GROUP BY internal_mid
