SELECT 'customers' AS feed, rule, failed_rows, checked_rows FROM (
  SELECT count(*) AS checked_rows,
    count(*) FILTER (WHERE NOT is_valid_customer_id) AS is_valid_customer_id,
    count(*) FILTER (WHERE NOT is_valid_email) AS is_valid_email,
    count(*) FILTER (WHERE NOT is_valid_name) AS is_valid_name,
    count(*) FILTER (WHERE NOT is_valid_date) AS is_valid_date FROM cust_s
) UNPIVOT (failed_rows FOR rule IN (is_valid_customer_id, is_valid_email, is_valid_name, is_valid_date))
UNION ALL
SELECT 'branches', rule, failed_rows, checked_rows FROM (
  SELECT count(*) AS checked_rows,
    count(*) FILTER (WHERE NOT is_valid_branch_id) AS is_valid_branch_id,
    count(*) FILTER (WHERE NOT is_valid_branch_type) AS is_valid_branch_type,
    count(*) FILTER (WHERE NOT is_valid_date) AS is_valid_date FROM br_s
) UNPIVOT (failed_rows FOR rule IN (is_valid_branch_id, is_valid_branch_type, is_valid_date))
UNION ALL
SELECT 'accounts', rule, failed_rows, checked_rows FROM (
  SELECT count(*) AS checked_rows,
    count(*) FILTER (WHERE NOT is_valid_customer) AS is_valid_customer,
    count(*) FILTER (WHERE NOT is_valid_branch) AS is_valid_branch,
    count(*) FILTER (WHERE NOT is_valid_account_type) AS is_valid_account_type,
    count(*) FILTER (WHERE NOT is_valid_account_status) AS is_valid_account_status,
    count(*) FILTER (WHERE NOT is_valid_dates) AS is_valid_dates,
    count(*) FILTER (WHERE NOT is_valid_status_date) AS is_valid_status_date FROM acc_s
) UNPIVOT (failed_rows FOR rule IN (is_valid_customer, is_valid_branch, is_valid_account_type, is_valid_account_status, is_valid_dates, is_valid_status_date))
UNION ALL
SELECT 'transactions', rule, failed_rows, checked_rows FROM (
  SELECT count(*) AS checked_rows,
    count(*) FILTER (WHERE NOT is_valid_account) AS is_valid_account,
    count(*) FILTER (WHERE NOT is_valid_transaction_type) AS is_valid_transaction_type,
    count(*) FILTER (WHERE NOT is_valid_transaction_status) AS is_valid_transaction_status,
    count(*) FILTER (WHERE NOT is_valid_channel) AS is_valid_channel,
    count(*) FILTER (WHERE NOT is_valid_amount) AS is_valid_amount,
    count(*) FILTER (WHERE NOT is_valid_dates) AS is_valid_dates FROM txn_s
) UNPIVOT (failed_rows FOR rule IN (is_valid_account, is_valid_transaction_type, is_valid_transaction_status, is_valid_channel, is_valid_amount, is_valid_dates))
