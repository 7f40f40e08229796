-- Every raw fee row with its rejection reasons and status.
WITH tagged AS (
    SELECT r.*, list_filter([
        CASE WHEN internal_mid IS NULL THEN 'missing_internal_mid' END,
        CASE WHEN period IS NULL THEN 'missing_period' END,
        CASE WHEN fee_id IS NULL THEN 'missing_fee_id' END,
        CASE WHEN meta_insert_timestamp IS NULL THEN 'missing_load_time' END,
        CASE WHEN meta_validation_errors IS NOT NULL THEN 'validation_errors' END], lambda x: x IS NOT NULL) AS reasons
    FROM raw_outlet_fees r
)
SELECT internal_mid, period, fee_id, fee_value, meta_file_name, meta_insert_timestamp, meta_validation_errors,
       CASE WHEN len(reasons) > 0 THEN 'rejected' ELSE 'valid' END AS status, reasons
FROM tagged
