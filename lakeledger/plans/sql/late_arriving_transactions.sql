, late AS (
  SELECT trim(transaction_id) AS transaction_id, trim(account_id) AS account_id,
    CASE WHEN regexp_full_match(trim(transaction_date), '\d{4}-\d{2}-\d{2}')
         THEN CAST(try_strptime(trim(transaction_date), '%Y-%m-%d') AS DATE) END AS transaction_date,
    file_name, CAST(file_modified_at AS DATE) AS landing_date
  FROM txn_feed
)
SELECT *, CAST(date_diff('day', transaction_date, landing_date) AS INTEGER) AS delay_days FROM late
WHERE date_diff('day', transaction_date, landing_date) >= 2
