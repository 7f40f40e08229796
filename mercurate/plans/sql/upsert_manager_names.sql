-- Managers by id: name of the id's last row, team of its first row.
WITH ordered AS (
    SELECT *,
           ROW_NUMBER() OVER (PARTITION BY relationship_manager_id
                              ORDER BY meta_insert_timestamp DESC NULLS LAST, name DESC NULLS LAST,
                                       team DESC NULLS LAST) AS from_last,
           ROW_NUMBER() OVER (PARTITION BY relationship_manager_id
                              ORDER BY meta_insert_timestamp ASC NULLS FIRST, name ASC NULLS FIRST,
                                       team ASC NULLS FIRST) AS from_first
    FROM raw_relationship_managers
)
SELECT l.relationship_manager_id, l.name, f.team
FROM ordered l JOIN ordered f ON f.relationship_manager_id = l.relationship_manager_id
WHERE l.from_last = 1 AND f.from_first = 1
