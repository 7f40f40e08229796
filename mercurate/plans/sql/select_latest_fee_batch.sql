-- Raw fee rows loaded on the newest load day.
SELECT * FROM raw_outlet_fees
WHERE CAST(meta_insert_timestamp AS DATE) = (SELECT CAST(MAX(meta_insert_timestamp) AS DATE) FROM raw_outlet_fees)
