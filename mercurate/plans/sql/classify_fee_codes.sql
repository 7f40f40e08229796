-- Raw fee rows with categories from the fixed fee-code rules.
SELECT r.*,
       CASE WHEN fee_id = 8 THEN 'Repeatable' WHEN fee_id = 369 THEN 'Non-Repeatable'
            WHEN fee_id IN (23379, 27917, 28046, 28279, 28525, 29542) THEN 'Repeatable' END AS fee_category_l1,
       CASE WHEN fee_id IN (8, 369, 23379, 27917, 28046, 28279, 28525, 29542) THEN 'Chargebacks' END AS fee_category_l2,
       CASE WHEN fee_id = 8 THEN 'Fees_Chargebacks' WHEN fee_id = 369 THEN 'Fees_ChargebacksSuspense'
            WHEN fee_id IN (23379, 27917, 28046, 28279, 28525, 29542) THEN 'Fees_MerchChargeback' END AS fee_category_l3
FROM raw_outlet_fees r
