-- Manager rows as quoted SQL value tuples.
SELECT relationship_manager_id,
       '(' || CASE WHEN relationship_manager_id IS NULL THEN 'NULL'
                   ELSE '''' || replace(relationship_manager_id, '''', '''''') || '''' END
       || ',' || CASE WHEN name IS NULL THEN 'NULL' ELSE '''' || replace(name, '''', '''''') || '''' END
       || ',' || CASE WHEN team IS NULL THEN 'NULL' ELSE '''' || replace(team, '''', '''''') || '''' END
       || ')' AS tuple
FROM raw_relationship_managers
