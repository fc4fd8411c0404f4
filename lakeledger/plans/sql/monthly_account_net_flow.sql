SELECT account_id, transaction_year, transaction_month, count(*) AS successful_rows,
  sum(CASE WHEN transaction_type IN ('Deposit', 'Interest Credit') THEN amount ELSE 0.0 END) AS total_inflow,
  sum(CASE WHEN transaction_type IN ('Withdrawal', 'Payment', 'Fee') THEN amount ELSE 0.0 END) AS total_outflow,
  sum(CASE WHEN transaction_type IN ('Deposit', 'Interest Credit') THEN amount ELSE 0.0 END)
    - sum(CASE WHEN transaction_type IN ('Withdrawal', 'Payment', 'Fee') THEN amount ELSE 0.0 END) AS net_flow
FROM fact WHERE is_successful = 1 GROUP BY ALL
