-- A truncated stage fee table: no rows.
SELECT * FROM stage_outlet_fees WHERE FALSE
