, c AS (SELECT count(*) AS raw_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (file_name, file_modified_at) FROM customer_feed)) AS distinct_content,
    (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (file_modified_at) FROM customer_feed)) AS pairs FROM customer_feed),
b AS (SELECT count(*) AS raw_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (file_name, file_modified_at) FROM branch_feed)) AS distinct_content,
    (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (file_modified_at) FROM branch_feed)) AS pairs FROM branch_feed),
a AS (SELECT count(*) AS raw_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (file_name, file_modified_at) FROM account_feed)) AS distinct_content,
    (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (file_modified_at) FROM account_feed)) AS pairs FROM account_feed),
t AS (SELECT count(*) AS raw_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (file_name, file_modified_at) FROM txn_feed)) AS distinct_content,
    (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (file_modified_at) FROM txn_feed)) AS pairs FROM txn_feed)
SELECT 'customers' AS feed, raw_rows, distinct_content, raw_rows - pairs AS repeats_same_file, pairs - distinct_content AS redelivered FROM c
UNION ALL SELECT 'branches', raw_rows, distinct_content, raw_rows - pairs, pairs - distinct_content FROM b
UNION ALL SELECT 'accounts', raw_rows, distinct_content, raw_rows - pairs, pairs - distinct_content FROM a
UNION ALL SELECT 'transactions', raw_rows, distinct_content, raw_rows - pairs, pairs - distinct_content FROM t
