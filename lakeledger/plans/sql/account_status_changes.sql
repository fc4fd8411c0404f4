, latest AS (
  SELECT account_id, account_status, closing_date, file_name FROM acc_all_s WHERE is_valid_record AND account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY _ord DESC) = 1
)
SELECT f.account_id, f.account_status AS first_status, l.account_status AS latest_status,
  l.closing_date AS latest_closing_date, l.file_name AS latest_file
FROM acc_s f JOIN latest l ON f.account_id = l.account_id
WHERE f.is_valid_record AND f.account_status IS DISTINCT FROM l.account_status
