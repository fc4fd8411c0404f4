, acc AS (
  SELECT account_type, count(*) AS accounts, count(*) FILTER (WHERE is_active) AS active_accounts,
    avg(interest_rate) AS avg_interest_rate FROM dim_account GROUP BY account_type
), tx AS (
  SELECT account_type, count(*) AS transaction_rows, sum(CASE WHEN is_successful = 1 THEN amount END) AS successful_value
  FROM fact GROUP BY account_type
)
SELECT acc.account_type, accounts, active_accounts, avg_interest_rate, coalesce(transaction_rows, 0) AS transaction_rows,
  successful_value
FROM acc LEFT JOIN tx ON acc.account_type = tx.account_type
