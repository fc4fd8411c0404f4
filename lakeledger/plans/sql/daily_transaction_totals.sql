SELECT transaction_date, count(*) AS transaction_rows, CAST(sum(is_successful) AS BIGINT) AS successful_rows,
  CAST(sum(is_failed) AS BIGINT) AS failed_rows, sum(CASE WHEN is_successful = 1 THEN amount END) AS successful_value
FROM fact GROUP BY transaction_date
