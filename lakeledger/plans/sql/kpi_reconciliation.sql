SELECT
  (SELECT sum(amount) FROM fact) AS fact_total,
  (SELECT sum(CASE WHEN transaction_type IN ('Deposit', 'Interest Credit', 'Withdrawal', 'Payment', 'Fee', 'Transfer') THEN amount ELSE 0.0 END) FROM fact) AS bucket_total,
  (SELECT sum(amount) FROM fact) AS month_total,
  (SELECT count(*) FROM fact) AS fact_rows,
  (SELECT count(transaction_id) FROM fact) AS counted_rows
