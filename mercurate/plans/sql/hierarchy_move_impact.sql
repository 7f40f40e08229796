-- Accounts whose topmost ancestor differs between the snapshots, with their fees.
WITH RECURSIVE edges AS (
    SELECT 'new' AS day, a.internal_mid AS id, p.internal_mid AS nxt
    FROM account_attributes a LEFT JOIN account_attributes p ON p.internal_mid = a.parent_internal_mid
    UNION ALL
    SELECT 'old', a.internal_mid, p.internal_mid
    FROM account_attributes_previous a LEFT JOIN account_attributes_previous p ON p.internal_mid = a.parent_internal_mid
),
walk(day, start, node, steps, path, looped) AS (
    SELECT day, id, id, 0, [id], FALSE FROM edges
    UNION ALL
    SELECT w.day, w.start, e.nxt, w.steps + 1, list_append(w.path, e.nxt), list_contains(w.path, e.nxt)
    FROM walk w JOIN edges e ON e.id = w.node AND e.day = w.day
    WHERE e.nxt IS NOT NULL AND NOT w.looped
),
tops AS (SELECT day, start, CASE WHEN bool_or(looped) THEN NULL ELSE arg_max(node, steps) END AS top FROM walk GROUP BY ALL),
moved AS (
    SELECT start, MAX(top) FILTER (day = 'old') AS old_top, MAX(top) FILTER (day = 'new') AS new_top
    FROM tops GROUP BY start HAVING old_top IS DISTINCT FROM new_top
),
fees AS (
    SELECT internal_mid, SUM(fee_value) AS total
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY internal_mid, period, fee_id
                    ORDER BY update_timestamp DESC, fee_value DESC NULLS LAST) AS rn FROM stage_outlet_fees) f WHERE rn = 1
    GROUP BY 1
)
SELECT old_top, new_top, COUNT(*), COALESCE(SUM(total), 0) FROM moved LEFT JOIN fees ON internal_mid = start GROUP BY 1, 2
