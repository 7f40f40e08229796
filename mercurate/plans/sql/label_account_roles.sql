-- Role of each account today by the first matching rule.
SELECT a.internal_mid,
       CASE WHEN a.account_type = 'INTL' THEN 'Internal'
            WHEN a.account_type = 'AGNY' THEN 'Agency'
            WHEN a.account_type IN ('SING', 'OUT') THEN 'Outlet'
            WHEN a.internal_mid = a.merchant_internal_mid THEN 'Merchant'
            WHEN a.internal_mid IN (SELECT parent_internal_mid FROM account_attributes
                                    WHERE account_type IN ('OUT', 'SING') AND parent_internal_mid IS NOT NULL)
                 THEN 'Chain_L1'
       END AS role
FROM account_attributes a
