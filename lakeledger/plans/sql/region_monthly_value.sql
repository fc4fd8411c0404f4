SELECT b.region, f.transaction_year, f.transaction_month, count(*) AS successful_rows, sum(f.amount) AS successful_value
FROM fact f LEFT JOIN silver_branches b ON f.branch_id = b.branch_id
WHERE f.is_successful = 1 GROUP BY ALL
