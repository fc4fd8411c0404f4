SELECT b.branch_id, count(a.branch_id) AS accounts,
  count(a.branch_id) FILTER (WHERE a.account_status = 'Active') AS active_accounts,
  count(a.branch_id) FILTER (WHERE a.account_status = 'Dormant') AS dormant_accounts,
  count(a.branch_id) FILTER (WHERE a.account_status = 'Closed') AS closed_accounts,
  count(DISTINCT a.customer_id) AS distinct_customers,
  avg(a.interest_rate) AS avg_interest_rate
FROM silver_branches b LEFT JOIN dim_account a ON a.branch_id = b.branch_id
GROUP BY b.branch_id
