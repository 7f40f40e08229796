-- Distinct raw fee rows with their copy counts.
SELECT internal_mid, period, fee_id, fee_value, meta_file_name, meta_insert_timestamp, meta_validation_errors,
       COUNT(*) AS n_copies
FROM raw_outlet_fees
GROUP BY ALL
