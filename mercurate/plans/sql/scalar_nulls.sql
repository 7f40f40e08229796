-- NULL defaults, choices and the NULL text marker on manager rows.
SELECT relationship_manager_id, name, team, COALESCE(team, 'unassigned') AS team_or_default,
       CASE WHEN meta_validation_errors IS NOT NULL THEN 'rejected' ELSE 'clean' END AS state,
       COALESCE(name, 'NULL') AS name_marker, NULLIF(COALESCE(name, 'NULL'), 'NULL') AS name_from_marker
FROM raw_relationship_managers
