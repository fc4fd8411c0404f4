SELECT merchant_category, count(*) AS payment_rows, count(DISTINCT merchant_name) AS distinct_merchants,
  sum(CASE WHEN is_successful = 1 THEN amount END) AS successful_value,
  avg(CASE WHEN is_successful = 1 THEN amount END) AS avg_successful_amount
FROM fact WHERE transaction_type = 'Payment' GROUP BY merchant_category
