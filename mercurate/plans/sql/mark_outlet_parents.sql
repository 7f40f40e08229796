-- Whether each account directly parents an outlet.
SELECT a.internal_mid,
       EXISTS (SELECT 1 FROM account_attributes o
               WHERE o.account_type IN ('OUT', 'SING') AND o.parent_internal_mid = a.internal_mid) AS is_outlet_parent
FROM account_attributes a
