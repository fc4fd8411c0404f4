, acc_u AS (
  SELECT account_id,
    account_type IN ('Savings', 'Current', 'Salary', 'Business') AS t,
    account_status IN ('Active', 'Dormant', 'Closed') AS s,
    is_valid_customer AND is_valid_branch AND is_valid_dates AND is_valid_status_date AS others
  FROM acc_s
), txn_u AS (
  SELECT transaction_id,
    transaction_type IN ('Payment', 'Deposit', 'Transfer', 'Withdrawal', 'Fee', 'Interest Credit') AS t,
    transaction_status IN ('Completed', 'Failed', 'Reversed') AS s,
    transaction_channel IN ('Mobile', 'Internet Banking', 'Branch', 'ATM', 'System') AS c,
    is_valid_account AND is_valid_amount AND is_valid_dates AS others
  FROM txn_s
)
SELECT 'accounts' AS feed, account_id AS record_id,
  concat_ws(',', CASE WHEN t IS NULL THEN 'is_valid_account_type' END, CASE WHEN s IS NULL THEN 'is_valid_account_status' END) AS unknown_rules
FROM acc_u WHERE others AND coalesce(t, true) AND coalesce(s, true) AND (t IS NULL OR s IS NULL)
UNION ALL
SELECT 'transactions', transaction_id,
  concat_ws(',', CASE WHEN t IS NULL THEN 'is_valid_transaction_type' END, CASE WHEN s IS NULL THEN 'is_valid_transaction_status' END,
    CASE WHEN c IS NULL THEN 'is_valid_channel' END)
FROM txn_u WHERE others AND coalesce(t, true) AND coalesce(s, true) AND coalesce(c, true) AND (t IS NULL OR s IS NULL OR c IS NULL)
