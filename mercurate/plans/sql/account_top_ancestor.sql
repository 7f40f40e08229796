-- Topmost ancestor and depth of each account, or in_cycle when its path loops.
WITH RECURSIVE edges AS (
    SELECT a.internal_mid AS id, p.internal_mid AS nxt
    FROM account_attributes a LEFT JOIN account_attributes p ON p.internal_mid = a.parent_internal_mid
),
walk(start, node, steps, path, looped) AS (
    SELECT id, id, 0, [id], FALSE FROM edges
    UNION ALL
    SELECT w.start, e.nxt, w.steps + 1, list_append(w.path, e.nxt), list_contains(w.path, e.nxt)
    FROM walk w JOIN edges e ON e.id = w.node
    WHERE e.nxt IS NOT NULL AND NOT w.looped
),
per_start AS (
    SELECT start, bool_or(looped) AS in_cycle, arg_max(node, steps) AS top, MAX(steps) AS depth
    FROM walk GROUP BY start
)
SELECT start AS internal_mid, CASE WHEN in_cycle THEN NULL ELSE top END AS top_internal_mid,
       CASE WHEN in_cycle THEN NULL ELSE CAST(depth AS INTEGER) END AS depth, in_cycle
FROM per_start
