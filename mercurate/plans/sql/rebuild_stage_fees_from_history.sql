-- Stage fee table rebuilt from the whole raw history.
WITH valid AS (
    SELECT * FROM raw_outlet_fees
    WHERE internal_mid IS NOT NULL AND period IS NOT NULL AND fee_id IS NOT NULL AND meta_insert_timestamp IS NOT NULL
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY internal_mid, period, fee_id
              ORDER BY meta_insert_timestamp DESC, fee_value DESC NULLS LAST, meta_file_name DESC) AS rn,
           MIN(meta_insert_timestamp) OVER (PARTITION BY internal_mid, period, fee_id) AS first_ts,
           MAX(meta_insert_timestamp) OVER (PARTITION BY internal_mid, period, fee_id) AS last_ts
    FROM valid
),
dim AS (
    SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY fee_id ORDER BY rate_fee_category_l1 ASC NULLS LAST,
                   rate_fee_category_l2 ASC NULLS LAST, fee_category_l3 ASC NULLS LAST) AS rn
                   FROM fee_categories) d WHERE rn = 1
)
SELECT w.internal_mid, w.period, w.fee_id, w.fee_value,
       d.rate_fee_category_l1, d.rate_fee_category_l2, d.fee_category_l3, w.first_ts, w.last_ts
FROM ranked w LEFT JOIN dim d ON d.fee_id = w.fee_id
WHERE w.rn = 1
