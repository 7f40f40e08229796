-- The settlement table with today's accounts appended.
SELECT * FROM stage_settlement
UNION ALL
SELECT internal_mid, parent_internal_mid, merchant_internal_mid, account_type, settlement_sort_code, NULL
FROM account_attributes
