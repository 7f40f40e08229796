-- Merchants with eligible rate changes but no status row.
SELECT merchant_internal_mid, MAX(CAST(last_msc_rate_change_date AS DATE)) AS max_rate_change_date,
       COUNT(*) AS n_accounts
FROM account_attributes
WHERE open_closed = 'Open' AND last_msc_rate_change_date IS NOT NULL AND test_account = FALSE
  AND merchant_internal_mid IS NOT NULL
  AND merchant_internal_mid NOT IN (SELECT merchant_internal_mid FROM merchant_status)
GROUP BY merchant_internal_mid
