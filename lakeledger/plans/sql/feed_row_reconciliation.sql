SELECT 'customers' AS feed, (SELECT count(*) FROM customer_feed) AS raw_rows, count(*) AS deduplicated_rows,
  count(*) FILTER (WHERE is_valid_record) AS clean_rows, count(*) FILTER (WHERE NOT is_valid_record) AS quarantined_rows FROM cust_s
UNION ALL SELECT 'branches', (SELECT count(*) FROM branch_feed), count(*), count(*) FILTER (WHERE is_valid_record), count(*) FILTER (WHERE NOT is_valid_record) FROM br_s
UNION ALL SELECT 'accounts', (SELECT count(*) FROM account_feed), count(*), count(*) FILTER (WHERE is_valid_record), count(*) FILTER (WHERE NOT is_valid_record) FROM acc_s
UNION ALL SELECT 'transactions', (SELECT count(*) FROM txn_feed), count(*), count(*) FILTER (WHERE is_valid_record), count(*) FILTER (WHERE NOT is_valid_record) FROM txn_s
