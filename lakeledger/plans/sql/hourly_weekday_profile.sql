SELECT transaction_day_of_week, transaction_hour, count(*) AS transaction_rows,
  sum(CASE WHEN is_successful = 1 THEN amount END) AS successful_value
FROM fact GROUP BY ALL
