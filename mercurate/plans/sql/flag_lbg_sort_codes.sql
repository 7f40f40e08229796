-- Sort-code validity and in-house settlement flag per account.
SELECT internal_mid, settlement_sort_code,
       settlement_sort_code IS NULL OR regexp_matches(settlement_sort_code, '^[0-9]{2}') AS code_valid,
       COALESCE(regexp_matches(settlement_sort_code, '^[0-9]{2}')
                AND substr(settlement_sort_code, 1, 2) IN ('12', '30', '77', '80'), FALSE) AS lbg_settlement
FROM account_attributes
