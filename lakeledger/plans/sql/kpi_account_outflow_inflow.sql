SELECT account_id,
  sum(CASE WHEN transaction_type IN ('Deposit', 'Interest Credit') THEN amount ELSE 0.0 END) AS total_inflow,
  sum(CASE WHEN transaction_type IN ('Withdrawal', 'Payment', 'Fee') THEN amount ELSE 0.0 END) AS total_outflow,
  sum(CASE WHEN transaction_type = 'Transfer' THEN amount ELSE 0.0 END) AS total_transfer
FROM fact GROUP BY account_id
