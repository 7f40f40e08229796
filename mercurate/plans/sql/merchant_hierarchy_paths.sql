-- Ids from each account upwards, one step at a time.
WITH RECURSIVE edges AS (
    SELECT a.internal_mid AS id, p.internal_mid AS nxt
    FROM account_attributes a LEFT JOIN account_attributes p ON p.internal_mid = a.parent_internal_mid
),
walk(id, path, nxt) AS (
    SELECT id, [id], nxt FROM edges
    UNION ALL
    SELECT w.id, list_append(w.path, w.nxt), e.nxt FROM walk w JOIN edges e ON e.id = w.nxt WHERE NOT list_contains(w.path, w.nxt)
)
SELECT id, path, nxt IS NOT NULL FROM walk WHERE nxt IS NULL OR list_contains(path, nxt)
