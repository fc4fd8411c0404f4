SELECT b.branch_id, b.branch_name, b.city, b.region,
  count(f.branch_id) AS transaction_rows,
  CAST(coalesce(sum(f.is_successful), 0) AS BIGINT) AS successful_rows,
  CAST(coalesce(sum(f.is_failed), 0) AS BIGINT) AS failed_rows,
  sum(CASE WHEN f.is_successful = 1 THEN f.amount END) AS successful_value
FROM silver_branches b LEFT JOIN fact f ON f.branch_id = b.branch_id
GROUP BY b.branch_id, b.branch_name, b.city, b.region
