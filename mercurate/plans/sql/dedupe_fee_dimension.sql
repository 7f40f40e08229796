-- One whole dimension row per fee id, smallest categories first, NULLs last.
SELECT fee_id, rate_fee_category_l1, rate_fee_category_l2, fee_category_l3
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY fee_id ORDER BY rate_fee_category_l1 ASC NULLS LAST,
             rate_fee_category_l2 ASC NULLS LAST, fee_category_l3 ASC NULLS LAST) AS rn
      FROM fee_categories) d
WHERE rn = 1
