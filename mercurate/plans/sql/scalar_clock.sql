-- Stage rows against a run clock of 2024-07-01 00:00:00.
SELECT internal_mid, period, fee_id, insert_timestamp, TIMESTAMP '2024-07-01 00:00:00' AS run_time,
       DATE '2024-07-01' AS run_date, CAST(insert_timestamp AS DATE) <= DATE '2024-07-01' AS dated_by_run
FROM stage_outlet_fees
