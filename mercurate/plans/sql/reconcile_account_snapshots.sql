-- Today's and yesterday's account snapshots combined per MID.
SELECT COALESCE(c.internal_mid, p.internal_mid) AS internal_mid,
       COALESCE(c.parent_internal_mid, p.parent_internal_mid) AS parent_internal_mid,
       COALESCE(c.merchant_internal_mid, p.merchant_internal_mid) AS merchant_internal_mid,
       COALESCE(c.account_type, p.account_type) AS account_type,
       p.current_standard_mid_type AS previous_standard_mid_type,
       c.internal_mid IS NOT NULL AS in_today,
       p.internal_mid IS NOT NULL AS in_previous
FROM account_attributes c
FULL OUTER JOIN account_attributes_previous p ON c.internal_mid = p.internal_mid
