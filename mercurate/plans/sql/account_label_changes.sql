-- Accounts whose label today differs from yesterday's (NULL-safe).
WITH RECURSIVE combined AS (
    SELECT COALESCE(c.internal_mid, p.internal_mid) AS internal_mid,
           COALESCE(c.parent_internal_mid, p.parent_internal_mid) AS parent_internal_mid,
           COALESCE(c.merchant_internal_mid, p.merchant_internal_mid) AS merchant_internal_mid,
           COALESCE(c.account_type, p.account_type) AS account_type,
           p.current_standard_mid_type AS previous_standard_mid_type,
           c.internal_mid IS NOT NULL AS in_today, p.internal_mid IS NOT NULL AS in_previous
    FROM account_attributes c
    FULL OUTER JOIN account_attributes_previous p ON c.internal_mid = p.internal_mid
),
based AS (
    SELECT x.*,
           CASE WHEN account_type = 'INTL' THEN 'Internal'
                WHEN account_type = 'AGNY' THEN 'Agency'
                WHEN account_type IN ('SING', 'OUT') THEN 'Outlet'
                WHEN internal_mid = merchant_internal_mid THEN 'Merchant'
                WHEN internal_mid IN (SELECT parent_internal_mid FROM combined
                                      WHERE account_type IN ('OUT', 'SING') AND parent_internal_mid IS NOT NULL)
                     THEN 'Chain_L1'
           END AS base
    FROM combined x
),
reach(internal_mid, lvl) AS (
    SELECT internal_mid, 1 FROM based WHERE base = 'Chain_L1'
    UNION
    SELECT b.internal_mid, r.lvl + 1
    FROM reach r
    JOIN based child ON child.internal_mid = r.internal_mid
    JOIN based b ON b.internal_mid = child.parent_internal_mid
    WHERE b.base IS NULL AND r.lvl < 6
),
best AS (SELECT internal_mid, MIN(lvl) AS lvl FROM reach GROUP BY internal_mid),
labelled AS (
    SELECT b.*, COALESCE(b.base, 'Chain_L' || CAST(best.lvl AS VARCHAR)) AS label
    FROM based b LEFT JOIN best ON best.internal_mid = b.internal_mid
)
SELECT internal_mid, previous_standard_mid_type AS previous_label, label AS current_label,
       CASE WHEN NOT in_previous THEN 'new' WHEN NOT in_today THEN 'gone' ELSE 'changed' END AS change
FROM labelled
WHERE previous_standard_mid_type IS DISTINCT FROM label
