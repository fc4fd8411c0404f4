, per_feed AS (
  SELECT 'customers' AS feed, customer_id AS k, is_valid_record AS v, quarantine_reason AS r, file_name, _ord, _rn FROM cust_all_s
  UNION ALL SELECT 'branches', branch_id, is_valid_record, quarantine_reason, file_name, _ord, _rn FROM br_all_s
  UNION ALL SELECT 'accounts', account_id, is_valid_record, quarantine_reason, file_name, _ord, _rn FROM acc_all_s
  UNION ALL SELECT 'transactions', transaction_id, is_valid_record, quarantine_reason, file_name, _ord, _rn FROM txn_all_s
), firsts AS (
  SELECT feed, k, r FROM per_feed WHERE _rn = 1 AND NOT v AND k IS NOT NULL
), passing AS (
  SELECT feed, k, arg_min(file_name, _ord) AS passing_file FROM per_feed WHERE v AND k IS NOT NULL GROUP BY feed, k
)
SELECT f.feed, f.k AS record_id, f.r AS first_reason, p.passing_file
FROM firsts f JOIN passing p ON f.feed = p.feed AND f.k = p.k
