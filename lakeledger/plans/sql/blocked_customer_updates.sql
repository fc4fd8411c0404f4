, latest AS (
  SELECT * FROM cust_all_s WHERE is_valid_record
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ord DESC) = 1
), pairs AS (
  SELECT f.customer_id, f.file_name AS first_file, l.file_name AS latest_file,
    concat_ws(',',
      CASE WHEN f.first_name IS DISTINCT FROM l.first_name THEN 'first_name' END,
      CASE WHEN f.last_name IS DISTINCT FROM l.last_name THEN 'last_name' END,
      CASE WHEN f.email IS DISTINCT FROM l.email THEN 'email' END,
      CASE WHEN f.phone IS DISTINCT FROM l.phone THEN 'phone' END,
      CASE WHEN f.address IS DISTINCT FROM l.address THEN 'address' END,
      CASE WHEN f.date_of_birth IS DISTINCT FROM l.date_of_birth THEN 'date_of_birth' END,
      CASE WHEN f.kyc_level IS DISTINCT FROM l.kyc_level THEN 'kyc_level' END) AS changed_columns
  FROM cust_s f JOIN latest l ON f.customer_id = l.customer_id
  WHERE f.is_valid_record
)
SELECT customer_id, changed_columns, first_file, latest_file FROM pairs WHERE changed_columns <> ''
