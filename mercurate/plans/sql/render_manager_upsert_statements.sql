-- Upsert statements of three manager rows each.
WITH ordered AS (
    SELECT *, ROW_NUMBER() OVER (ORDER BY relationship_manager_id ASC NULLS FIRST,
              meta_insert_timestamp ASC NULLS FIRST, name ASC NULLS FIRST, team ASC NULLS FIRST) - 1 AS pos
    FROM raw_relationship_managers
),
tuples AS (
    SELECT pos // 3 AS batch_no, pos % 3 AS slot,
           '(' || '''' || replace(relationship_manager_id, '''', '''''') || ''''
           || ',' || CASE WHEN name IS NULL THEN 'NULL' ELSE '''' || replace(name, '''', '''''') || '''' END
           || ',' || CASE WHEN team IS NULL THEN 'NULL' ELSE '''' || replace(team, '''', '''''') || '''' END
           || ')' AS tuple
    FROM ordered
)
SELECT CAST(batch_no AS BIGINT) AS batch_no,
       'INSERT INTO relationship_managers (relationship_manager_id, name, team) VALUES '
       || string_agg(tuple, ',' ORDER BY slot)
       || ' ON DUPLICATE KEY UPDATE name = VALUES(name), team = VALUES(team);' AS statement
FROM tuples
GROUP BY batch_no
