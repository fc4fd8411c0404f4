SELECT transaction_channel, count(*) AS transaction_rows,
  count(*) FILTER (WHERE transaction_status = 'Completed') AS completed_rows,
  count(*) FILTER (WHERE transaction_status = 'Failed') AS failed_rows,
  count(*) FILTER (WHERE transaction_status = 'Reversed') AS reversed_rows,
  (count(*) FILTER (WHERE transaction_status = 'Failed')) / count(*) AS failure_rate
FROM fact GROUP BY transaction_channel
