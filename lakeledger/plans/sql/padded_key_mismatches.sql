SELECT 'customers' AS feed, c.customer_id AS stored_id,
  (SELECT count(*) FROM acc_s a WHERE NOT a.is_valid_customer AND a.customer_id = trim(c.customer_id)) AS stranded_accounts
FROM silver_customers c WHERE c.customer_id <> trim(c.customer_id)
UNION ALL
SELECT 'branches', b.branch_id,
  (SELECT count(*) FROM acc_s a WHERE NOT a.is_valid_branch AND a.branch_id = trim(b.branch_id))
FROM silver_branches b WHERE b.branch_id <> trim(b.branch_id)
