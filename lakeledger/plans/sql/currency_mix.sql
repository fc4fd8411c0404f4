SELECT currency, count(*) AS transaction_rows, count(DISTINCT account_id) AS distinct_accounts,
  sum(CASE WHEN is_successful = 1 THEN amount END) AS successful_value
FROM fact GROUP BY currency
