-- Raw fee rows with every key and a load time.
SELECT * FROM raw_outlet_fees
WHERE internal_mid IS NOT NULL AND period IS NOT NULL AND fee_id IS NOT NULL AND meta_insert_timestamp IS NOT NULL
