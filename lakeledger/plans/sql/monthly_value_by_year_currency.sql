SELECT transaction_year, transaction_month, currency, count(*) AS transaction_rows, sum(amount) AS total_value,
  sum(CASE WHEN is_successful = 1 THEN amount END) AS successful_value
FROM fact GROUP BY ALL
