-- Tariff flags recomputed from the listed external MIDs.
SELECT t.internal_mid,
       EXISTS (SELECT 1 FROM account_attributes a JOIN paydit_mids p ON p.external_mid = a.external_mid
               WHERE a.internal_mid = t.internal_mid) AS pricing_tariff_paydit
FROM outlet_pricing_tariff t
