SELECT a.account_id, a.account_status, a.closing_date, count(*) AS transaction_rows,
  count(*) FILTER (WHERE f.is_successful = 1) AS successful_rows, max(f.transaction_date) AS last_transaction_date
FROM dim_account a JOIN fact f ON f.account_id = a.account_id
WHERE a.account_status IN ('Dormant', 'Closed')
GROUP BY a.account_id, a.account_status, a.closing_date
