-- Manager rows in write batches of 1,000.
SELECT relationship_manager_id, name, team, meta_insert_timestamp,
       CAST((rn - 1) // 1000 AS BIGINT) AS batch_no, CAST((rn - 1) % 1000 AS INTEGER) AS slot
FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY relationship_manager_id ASC NULLS FIRST,
             meta_insert_timestamp ASC NULLS FIRST, name ASC NULLS FIRST, team ASC NULLS FIRST) AS rn
      FROM raw_relationship_managers) r
