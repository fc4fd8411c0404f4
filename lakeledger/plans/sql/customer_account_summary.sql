, per_account AS (
  SELECT account_id, count(*) AS n,
    sum(CASE WHEN transaction_type IN ('Deposit', 'Interest Credit') THEN amount ELSE 0.0 END) AS i,
    sum(CASE WHEN transaction_type IN ('Withdrawal', 'Payment', 'Fee') THEN amount ELSE 0.0 END) AS o,
    sum(CASE WHEN transaction_type = 'Transfer' THEN amount ELSE 0.0 END) AS t
  FROM fact GROUP BY account_id
)
SELECT c.customer_id,
  count(a.customer_id) AS accounts,
  count(a.customer_id) FILTER (WHERE a.is_active) AS active_accounts,
  CAST(coalesce(sum(p.n), 0) AS BIGINT) AS transaction_rows,
  coalesce(sum(p.i), 0.0) AS total_inflow,
  coalesce(sum(p.o), 0.0) AS total_outflow,
  coalesce(sum(p.t), 0.0) AS total_transfer
FROM silver_customers c
LEFT JOIN dim_account a ON a.customer_id = c.customer_id
LEFT JOIN per_account p ON p.account_id = a.account_id
GROUP BY c.customer_id
