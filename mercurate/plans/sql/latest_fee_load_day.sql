-- Calendar day of the newest raw fee load time.
SELECT CAST(MAX(meta_insert_timestamp) AS DATE) AS latest_load_day FROM raw_outlet_fees
