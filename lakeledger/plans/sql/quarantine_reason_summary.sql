SELECT 'customers' AS feed, quarantine_reason, count(*) AS rows FROM cust_s WHERE NOT is_valid_record GROUP BY ALL
UNION ALL SELECT 'branches', quarantine_reason, count(*) FROM br_s WHERE NOT is_valid_record GROUP BY ALL
UNION ALL SELECT 'accounts', quarantine_reason, count(*) FROM acc_s WHERE NOT is_valid_record GROUP BY ALL
UNION ALL SELECT 'transactions', quarantine_reason, count(*) FROM txn_s WHERE NOT is_valid_record GROUP BY ALL
