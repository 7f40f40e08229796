-- Rejected rows of the raw tables rendered as text.
WITH fmt AS (
    SELECT 'raw_outlet_fees' AS table_name,
           '(' || COALESCE(internal_mid, 'NULL') || ', ' || COALESCE(period, 'NULL') || ', '
           || COALESCE(CAST(fee_id AS VARCHAR), 'NULL') || ', ' || COALESCE(CAST(fee_value AS VARCHAR), 'NULL') || ', '
           || COALESCE(meta_file_name, 'NULL') || ', '
           || COALESCE(strftime(meta_insert_timestamp, '%Y-%m-%d %H:%M:%S.%f'), 'NULL') || ', '
           || meta_validation_errors || ')' AS row_text,
           meta_validation_errors
    FROM raw_outlet_fees WHERE meta_validation_errors IS NOT NULL
    UNION ALL
    SELECT 'raw_pl_history',
           '(' || COALESCE(internal_mid, 'NULL') || ', ' || COALESCE(period, 'NULL') || ', '
           || COALESCE(CAST(value AS VARCHAR), 'NULL') || ', ' || COALESCE(meta_file_name, 'NULL') || ', '
           || COALESCE(strftime(meta_insert_timestamp, '%Y-%m-%d %H:%M:%S.%f'), 'NULL') || ', '
           || meta_validation_errors || ')',
           meta_validation_errors
    FROM raw_pl_history WHERE meta_validation_errors IS NOT NULL
    UNION ALL
    SELECT 'raw_relationship_managers',
           '(' || COALESCE(relationship_manager_id, 'NULL') || ', ' || COALESCE(name, 'NULL') || ', '
           || COALESCE(team, 'NULL') || ', '
           || COALESCE(strftime(meta_insert_timestamp, '%Y-%m-%d %H:%M:%S.%f'), 'NULL') || ', '
           || meta_validation_errors || ')',
           meta_validation_errors
    FROM raw_relationship_managers WHERE meta_validation_errors IS NOT NULL
)
SELECT * FROM fmt
