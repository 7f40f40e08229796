-- Self-parents, parents that are not accounts, and accounts on cycles of two or more.
WITH RECURSIVE edges AS (
    SELECT a.internal_mid AS id, p.internal_mid AS nxt
    FROM account_attributes a JOIN account_attributes p ON p.internal_mid = a.parent_internal_mid
),
walk(start, node, steps) AS (
    SELECT id, nxt, 1 FROM edges
    UNION
    SELECT w.start, e.nxt, w.steps + 1
    FROM walk w JOIN edges e ON e.id = w.node
    WHERE w.node <> w.start AND w.steps < (SELECT COUNT(*) FROM account_attributes)
)
SELECT internal_mid, 'self_parent' AS issue FROM account_attributes WHERE parent_internal_mid = internal_mid
UNION ALL
SELECT internal_mid, 'missing_parent' FROM account_attributes
WHERE parent_internal_mid IS NOT NULL AND parent_internal_mid NOT IN (SELECT internal_mid FROM account_attributes)
UNION ALL
SELECT DISTINCT start, 'cycle' FROM walk WHERE node = start AND steps >= 2
