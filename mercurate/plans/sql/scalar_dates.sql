-- Load times truncated to the day, and as dates.
SELECT meta_file_name, meta_insert_timestamp, date_trunc('day', meta_insert_timestamp) AS load_day_start,
       CAST(meta_insert_timestamp AS DATE) AS load_date
FROM raw_outlet_fees
