-- Open, non-test accounts whose rate changed on or after 2024-01-01.
SELECT internal_mid, merchant_internal_mid, last_msc_rate_change_date
FROM account_attributes
WHERE open_closed = 'Open' AND test_account = FALSE
  AND CAST(last_msc_rate_change_date AS DATE) >= DATE '2024-01-01'
