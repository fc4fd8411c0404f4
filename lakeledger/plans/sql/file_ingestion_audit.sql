, raw AS (
  SELECT file_name, count(*) AS n FROM (
    SELECT file_name FROM customer_feed UNION ALL SELECT file_name FROM branch_feed
    UNION ALL SELECT file_name FROM account_feed UNION ALL SELECT file_name FROM txn_feed) GROUP BY file_name
), kept AS (
  SELECT file_name, count(*) FILTER (WHERE v) AS c, count(*) FILTER (WHERE NOT v) AS q FROM (
    SELECT file_name, is_valid_record AS v FROM cust_s UNION ALL SELECT file_name, is_valid_record FROM br_s
    UNION ALL SELECT file_name, is_valid_record FROM acc_s UNION ALL SELECT file_name, is_valid_record FROM txn_s) GROUP BY file_name
)
SELECT m.file_name, m.feed, m.modified_at, coalesce(raw.n, 0) AS raw_rows, coalesce(kept.c, 0) AS clean_rows,
  coalesce(kept.q, 0) AS quarantined_rows, coalesce(raw.n, 0) - coalesce(kept.c, 0) - coalesce(kept.q, 0) AS dropped_repeats
FROM feed_files m LEFT JOIN raw ON raw.file_name = m.file_name LEFT JOIN kept ON kept.file_name = m.file_name
