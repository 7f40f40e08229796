-- Newest raw P&L row per (internal_mid, period).
SELECT internal_mid, period, value, meta_file_name, meta_insert_timestamp, meta_validation_errors
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY internal_mid, period
             ORDER BY meta_insert_timestamp DESC NULLS LAST, value DESC NULLS LAST, meta_file_name DESC NULLS LAST,
                      meta_validation_errors ASC NULLS FIRST) AS rn
      FROM raw_pl_history) r
WHERE rn = 1
