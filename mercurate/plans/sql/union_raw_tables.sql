-- All raw tables stacked by column name.
SELECT 'raw_outlet_fees' AS table_name, internal_mid, period, fee_id, fee_value, CAST(NULL AS DECIMAL(18,2)) AS value,
       CAST(NULL AS VARCHAR) AS relationship_manager_id, CAST(NULL AS VARCHAR) AS name, CAST(NULL AS VARCHAR) AS team,
       meta_file_name, meta_insert_timestamp, meta_validation_errors
FROM raw_outlet_fees
UNION ALL
SELECT 'raw_pl_history', internal_mid, period, NULL, NULL, value, NULL, NULL, NULL,
       meta_file_name, meta_insert_timestamp, meta_validation_errors
FROM raw_pl_history
UNION ALL
SELECT 'raw_relationship_managers', NULL, NULL, NULL, NULL, NULL, relationship_manager_id, name, team,
       NULL, meta_insert_timestamp, meta_validation_errors
FROM raw_relationship_managers
