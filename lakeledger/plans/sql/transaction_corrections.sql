, rows AS (SELECT * FROM txn_clean_rows WHERE transaction_id IS NOT NULL),
versions AS (
  SELECT transaction_id, count(*) AS versions FROM (
    SELECT DISTINCT transaction_id, account_id, transaction_type, transaction_channel, transaction_status, currency,
      merchant_name, merchant_category, reference_number, amount, transaction_date, transaction_timestamp, created_at, narration
    FROM rows) GROUP BY transaction_id
), ends AS (
  SELECT transaction_id,
    arg_min_null(file_name, _ord) AS first_file, arg_min_null(transaction_status, _ord) AS first_status, arg_min_null(amount, _ord) AS first_amount,
    arg_max_null(file_name, _ord) AS last_file, arg_max_null(transaction_status, _ord) AS last_status, arg_max_null(amount, _ord) AS last_amount
  FROM rows GROUP BY transaction_id
)
SELECT v.transaction_id, v.versions, e.first_file, e.first_status, e.first_amount, e.last_file, e.last_status, e.last_amount
FROM versions v JOIN ends e ON v.transaction_id = e.transaction_id WHERE v.versions >= 2
