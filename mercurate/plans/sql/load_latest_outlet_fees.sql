-- Next stage fee table after the newest-day load, run at 2024-07-01 00:00:00.
-- Written as kept + updated + inserted rows.
WITH latest AS (
    SELECT CAST(MAX(meta_insert_timestamp) AS DATE) AS day FROM raw_outlet_fees
),
day_rows AS (
    SELECT DISTINCT r.*
    FROM raw_outlet_fees r, latest
    WHERE CAST(r.meta_insert_timestamp AS DATE) = latest.day
      AND r.internal_mid IS NOT NULL AND r.period IS NOT NULL AND r.fee_id IS NOT NULL
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY internal_mid, period, fee_id
        ORDER BY meta_insert_timestamp DESC, fee_value DESC NULLS LAST, meta_file_name DESC) AS rn
    FROM day_rows
),
dim AS (
    SELECT fee_id, rate_fee_category_l1 AS l1, rate_fee_category_l2 AS l2, fee_category_l3 AS l3
    FROM (SELECT *, ROW_NUMBER() OVER (
              PARTITION BY fee_id
              ORDER BY rate_fee_category_l1 ASC NULLS LAST, rate_fee_category_l2 ASC NULLS LAST,
                       fee_category_l3 ASC NULLS LAST) AS rn
          FROM fee_categories) d
    WHERE rn = 1
),
src AS (
    SELECT w.internal_mid, w.period, w.fee_id, w.fee_value, dim.l1, dim.l2, dim.l3
    FROM ranked w LEFT JOIN dim ON w.fee_id = dim.fee_id
    WHERE w.rn = 1
),
matchable AS (
    SELECT * FROM stage_outlet_fees
    WHERE CAST(insert_timestamp AS DATE) <= DATE '2024-07-01'
)
SELECT st.internal_mid, st.period, st.fee_id, st.fee_value, st.fee_category_l1, st.fee_category_l2,
       st.fee_category_l3, st.insert_timestamp, st.update_timestamp
FROM stage_outlet_fees st
WHERE NOT COALESCE(CAST(st.insert_timestamp AS DATE) <= DATE '2024-07-01', FALSE)
   OR NOT EXISTS (SELECT 1 FROM src
                  WHERE src.internal_mid = st.internal_mid AND src.period = st.period AND src.fee_id = st.fee_id)
UNION ALL
SELECT m.internal_mid, m.period, m.fee_id, src.fee_value, src.l1, src.l2, src.l3,
       m.insert_timestamp, TIMESTAMP '2024-07-01 00:00:00'
FROM matchable m
JOIN src ON src.internal_mid = m.internal_mid AND src.period = m.period AND src.fee_id = m.fee_id
UNION ALL
SELECT src.internal_mid, src.period, src.fee_id, src.fee_value, src.l1, src.l2, src.l3,
       TIMESTAMP '2024-07-01 00:00:00', TIMESTAMP '2024-07-01 00:00:00'
FROM src
WHERE NOT EXISTS (SELECT 1 FROM matchable m
                  WHERE src.internal_mid = m.internal_mid AND src.period = m.period AND src.fee_id = m.fee_id)
