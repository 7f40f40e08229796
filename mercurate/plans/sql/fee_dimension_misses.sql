-- Fee ids of raw loads missing from the dimension.
SELECT fee_id, COUNT(*) AS n_rows, MIN(meta_insert_timestamp) AS first_load, MAX(meta_insert_timestamp) AS last_load
FROM raw_outlet_fees
WHERE fee_id IS NOT NULL AND fee_id NOT IN (SELECT fee_id FROM fee_categories WHERE fee_id IS NOT NULL)
GROUP BY fee_id
