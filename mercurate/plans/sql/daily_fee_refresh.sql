-- Stage fees after the newest-day load at 2024-07-01 00:00:00, then the category refresh.
WITH latest AS (
    SELECT CAST(MAX(meta_insert_timestamp) AS DATE) AS day FROM raw_outlet_fees
),
ranked AS (
    SELECT r.*, ROW_NUMBER() OVER (
        PARTITION BY internal_mid, period, fee_id
        ORDER BY meta_insert_timestamp DESC, fee_value DESC NULLS LAST, meta_file_name DESC) AS rn
    FROM raw_outlet_fees r, latest
    WHERE CAST(r.meta_insert_timestamp AS DATE) = latest.day
      AND r.internal_mid IS NOT NULL AND r.period IS NOT NULL AND r.fee_id IS NOT NULL
),
dim AS (
    SELECT fee_id, rate_fee_category_l1 AS l1, rate_fee_category_l2 AS l2, fee_category_l3 AS l3
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY fee_id ORDER BY rate_fee_category_l1 ASC NULLS LAST,
                 rate_fee_category_l2 ASC NULLS LAST, fee_category_l3 ASC NULLS LAST) AS rn
          FROM fee_categories) d
    WHERE rn = 1
),
src AS (
    SELECT w.internal_mid, w.period, w.fee_id, w.fee_value, dim.l1, dim.l2, dim.l3
    FROM ranked w LEFT JOIN dim ON w.fee_id = dim.fee_id WHERE w.rn = 1
),
loaded AS (
    SELECT st.internal_mid, st.period, st.fee_id,
           CASE WHEN src.internal_mid IS NULL THEN st.fee_value ELSE src.fee_value END AS fee_value,
           CASE WHEN src.internal_mid IS NULL THEN st.fee_category_l1 ELSE src.l1 END AS c1,
           CASE WHEN src.internal_mid IS NULL THEN st.fee_category_l2 ELSE src.l2 END AS c2,
           CASE WHEN src.internal_mid IS NULL THEN st.fee_category_l3 ELSE src.l3 END AS c3,
           st.insert_timestamp,
           CASE WHEN src.internal_mid IS NULL THEN st.update_timestamp ELSE TIMESTAMP '2024-07-01 00:00:00' END AS update_timestamp
    FROM stage_outlet_fees st
    LEFT JOIN src ON src.internal_mid = st.internal_mid AND src.period = st.period AND src.fee_id = st.fee_id
                 AND CAST(st.insert_timestamp AS DATE) <= DATE '2024-07-01'
    UNION ALL
    SELECT src.internal_mid, src.period, src.fee_id, src.fee_value, src.l1, src.l2, src.l3,
           TIMESTAMP '2024-07-01 00:00:00', TIMESTAMP '2024-07-01 00:00:00'
    FROM src
    WHERE NOT EXISTS (SELECT 1 FROM stage_outlet_fees m
                      WHERE CAST(m.insert_timestamp AS DATE) <= DATE '2024-07-01'
                        AND src.internal_mid = m.internal_mid AND src.period = m.period AND src.fee_id = m.fee_id)
)
SELECT l.internal_mid, l.period, l.fee_id, l.fee_value,
       CASE WHEN d.fee_id IS NULL THEN l.c1 ELSE d.l1 END, CASE WHEN d.fee_id IS NULL THEN l.c2 ELSE d.l2 END,
       CASE WHEN d.fee_id IS NULL THEN l.c3 ELSE d.l3 END, l.insert_timestamp, l.update_timestamp
FROM loaded l LEFT JOIN dim d ON d.fee_id = l.fee_id
