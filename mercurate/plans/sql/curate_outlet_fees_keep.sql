-- Stage fees plus classified raw rows of accounts the stage does not hold.
SELECT * FROM stage_outlet_fees
UNION ALL
SELECT internal_mid, period, fee_id, fee_value,
       CASE WHEN fee_id = 8 THEN 'Repeatable' WHEN fee_id = 369 THEN 'Non-Repeatable'
            WHEN fee_id IN (23379, 27917, 28046, 28279, 28525, 29542) THEN 'Repeatable' END,
       CASE WHEN fee_id IN (8, 369, 23379, 27917, 28046, 28279, 28525, 29542) THEN 'Chargebacks' END,
       CASE WHEN fee_id = 8 THEN 'Fees_Chargebacks' WHEN fee_id = 369 THEN 'Fees_ChargebacksSuspense'
            WHEN fee_id IN (23379, 27917, 28046, 28279, 28525, 29542) THEN 'Fees_MerchChargeback' END,
       TIMESTAMP '2024-07-01 00:00:00', TIMESTAMP '2024-07-01 00:00:00'
FROM raw_outlet_fees
WHERE internal_mid IS NOT NULL AND internal_mid NOT IN (SELECT internal_mid FROM stage_outlet_fees)
