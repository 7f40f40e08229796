-- Every raw fee row, values unchanged.
SELECT * FROM raw_outlet_fees
