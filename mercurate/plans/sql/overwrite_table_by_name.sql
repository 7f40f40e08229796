-- The settlement table after being replaced by today's accounts.
SELECT internal_mid, parent_internal_mid, merchant_internal_mid, account_type, settlement_sort_code,
       CAST(NULL AS VARCHAR) AS lbg_settlement
FROM account_attributes
