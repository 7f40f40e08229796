-- Whether each account's external MID is on the tariff list.
SELECT a.internal_mid,
       COALESCE(a.external_mid IN (SELECT external_mid FROM paydit_mids WHERE external_mid IS NOT NULL), FALSE) AS listed
FROM account_attributes a
