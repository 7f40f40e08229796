-- Merchant status after moving stored dates forward, run at 2024-07-01 00:00:00.
WITH latest AS (
    SELECT merchant_internal_mid, MAX(CAST(last_msc_rate_change_date AS DATE)) AS d
    FROM account_attributes
    WHERE open_closed = 'Open' AND last_msc_rate_change_date IS NOT NULL AND test_account = FALSE
    GROUP BY merchant_internal_mid
)
SELECT m.merchant_internal_mid,
       CASE WHEN l.d IS NOT NULL AND (m.merch_msc_rate_change_date IS NULL OR m.merch_msc_rate_change_date < l.d)
            THEN l.d ELSE m.merch_msc_rate_change_date END AS merch_msc_rate_change_date,
       CASE WHEN l.d IS NOT NULL AND (m.merch_msc_rate_change_date IS NULL OR m.merch_msc_rate_change_date < l.d)
            THEN TIMESTAMP '2024-07-01 00:00:00' ELSE m.update_timestamp END AS update_timestamp
FROM merchant_status m LEFT JOIN latest l ON l.merchant_internal_mid = m.merchant_internal_mid
