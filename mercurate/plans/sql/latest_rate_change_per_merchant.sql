-- Latest rate-change date per merchant over open, non-test, dated accounts.
SELECT merchant_internal_mid, MAX(CAST(last_msc_rate_change_date AS DATE)) AS max_rate_change_date
FROM account_attributes
WHERE open_closed = 'Open' AND last_msc_rate_change_date IS NOT NULL AND test_account = FALSE
GROUP BY merchant_internal_mid
