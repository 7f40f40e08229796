-- Next stored settlement table: valid incoming rows update every stored copy of their MID;
-- new MIDs are appended; rows with malformed sort codes do neither.
WITH incoming AS (
    SELECT internal_mid, parent_internal_mid, merchant_internal_mid, account_type, settlement_sort_code,
           CASE WHEN COALESCE(regexp_matches(settlement_sort_code, '^[0-9]{2}')
                              AND substr(settlement_sort_code, 1, 2) IN ('12', '30', '77', '80'), FALSE)
                THEN 'TRUE' ELSE 'FALSE' END AS lbg_settlement
    FROM account_attributes
    WHERE settlement_sort_code IS NULL OR regexp_matches(settlement_sort_code, '^[0-9]{2}')
)
SELECT s.* FROM stage_settlement s
WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.internal_mid = s.internal_mid)
UNION ALL
SELECT i.* FROM stage_settlement s JOIN incoming i ON i.internal_mid = s.internal_mid
UNION ALL
SELECT i.* FROM incoming i
WHERE NOT EXISTS (SELECT 1 FROM stage_settlement s WHERE s.internal_mid = i.internal_mid)
