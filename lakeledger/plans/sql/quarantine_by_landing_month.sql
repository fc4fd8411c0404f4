, q AS (
  SELECT 'customers' AS feed, file_modified_at, quarantine_reason FROM cust_s WHERE NOT is_valid_record
  UNION ALL SELECT 'branches', file_modified_at, quarantine_reason FROM br_s WHERE NOT is_valid_record
  UNION ALL SELECT 'accounts', file_modified_at, quarantine_reason FROM acc_s WHERE NOT is_valid_record
  UNION ALL SELECT 'transactions', file_modified_at, quarantine_reason FROM txn_s WHERE NOT is_valid_record
)
SELECT feed, CAST(year(file_modified_at) AS INTEGER) AS landing_year, CAST(month(file_modified_at) AS INTEGER) AS landing_month,
  quarantine_reason, count(*) AS rows
FROM q GROUP BY ALL
