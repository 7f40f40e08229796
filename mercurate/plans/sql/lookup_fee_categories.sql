-- Raw fee rows with every matching dimension row's categories.
SELECT r.*, d.rate_fee_category_l1, d.rate_fee_category_l2, d.fee_category_l3
FROM raw_outlet_fees r LEFT JOIN fee_categories d ON d.fee_id = r.fee_id
