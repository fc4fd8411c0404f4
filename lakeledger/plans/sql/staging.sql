-- Reference pipeline in DuckDB: the four feeds deduplicated first-wins in file order,
-- cleaned, checked against their clean parents and judged by the same rules.
WITH
cust_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY file_modified_at, file_name, customer_id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST, phone NULLS FIRST, address NULLS FIRST, date_of_birth NULLS FIRST, updated_at NULLS FIRST, kyc_level NULLS FIRST) AS _rn,
    row_number() OVER (ORDER BY file_modified_at, file_name, customer_id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST, phone NULLS FIRST, address NULLS FIRST, date_of_birth NULLS FIRST, updated_at NULLS FIRST, kyc_level NULLS FIRST) AS _ord FROM customer_feed
),
cust_clean_rows AS (
  SELECT
    customer_id AS customer_id,
    array_to_string(list_transform(string_split(lower(trim(first_name)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS first_name,
    array_to_string(list_transform(string_split(lower(trim(last_name)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS last_name,
    lower(trim(email)) AS email,
    trim(phone) AS phone,
    trim(address) AS address,
    CASE WHEN regexp_full_match(date_of_birth, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date_of_birth, '%Y-%m-%d') AS DATE) END AS date_of_birth,
    updated_at AS updated_at,
    kyc_level AS kyc_level,
    file_name, file_modified_at, _rn, _ord
  FROM cust_ranked
),
cust_flags AS (
  SELECT *,
    coalesce(customer_id IS NOT NULL AND length(customer_id) > 0, false) AS is_valid_customer_id,
    coalesce(email IS NOT NULL AND regexp_matches(email, '^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$'), false) AS is_valid_email,
    coalesce(first_name IS NOT NULL AND length(first_name) > 0 AND last_name IS NOT NULL AND length(last_name) > 0, false) AS is_valid_name,
    coalesce(date_of_birth IS NULL OR (date_of_birth >= DATE '1900-01-01' AND date_of_birth <= DATE '2026-01-01'), false) AS is_valid_date
  FROM cust_clean_rows
),
cust_all_s AS (
  SELECT *,
    is_valid_customer_id AND is_valid_email AND is_valid_name AND is_valid_date AS is_valid_record,
    CASE WHEN NOT is_valid_customer_id THEN 'Invalid or missing customer_id'
         WHEN NOT is_valid_email THEN 'Invalid email format'
         WHEN NOT is_valid_name THEN 'Missing or invalid name'
         WHEN NOT is_valid_date THEN 'Invalid date of birth' END AS quarantine_reason
  FROM cust_flags
),
cust_s AS (
  SELECT * FROM cust_all_s WHERE _rn = 1
),
silver_customers AS (
  SELECT customer_id, first_name, last_name, email, phone, address, date_of_birth, kyc_level FROM cust_s WHERE is_valid_record
),
br_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY file_modified_at, file_name, branch_id NULLS FIRST, branch_name NULLS FIRST, city NULLS FIRST, state NULLS FIRST, region NULLS FIRST, branch_type NULLS FIRST, branch_status NULLS FIRST, opening_date NULLS FIRST) AS _rn,
    row_number() OVER (ORDER BY file_modified_at, file_name, branch_id NULLS FIRST, branch_name NULLS FIRST, city NULLS FIRST, state NULLS FIRST, region NULLS FIRST, branch_type NULLS FIRST, branch_status NULLS FIRST, opening_date NULLS FIRST) AS _ord FROM branch_feed
),
br_clean_rows AS (
  SELECT
    branch_id AS branch_id,
    array_to_string(list_transform(string_split(lower(trim(branch_name)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS branch_name,
    array_to_string(list_transform(string_split(lower(trim(city)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS city,
    array_to_string(list_transform(string_split(lower(trim(state)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS state,
    array_to_string(list_transform(string_split(lower(trim(region)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS region,
    branch_type AS branch_type,
    array_to_string(list_transform(string_split(lower(trim(branch_status)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS branch_status,
    CASE WHEN regexp_full_match(opening_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(opening_date, '%Y-%m-%d') AS DATE) END AS opening_date,
    file_name, file_modified_at, _rn, _ord
  FROM br_ranked
),
br_flags AS (
  SELECT *,
    coalesce(branch_id IS NOT NULL AND length(branch_id) > 0, false) AS is_valid_branch_id,
    coalesce(branch_type IN ('Metro', 'Semi-Urban', 'Urban', 'Rural'), false) AS is_valid_branch_type,
    coalesce(opening_date IS NULL OR (opening_date >= DATE '1900-01-01' AND opening_date <= DATE '2026-01-01'), false) AS is_valid_date
  FROM br_clean_rows
),
br_all_s AS (
  SELECT *,
    is_valid_branch_id AND is_valid_branch_type AND is_valid_date AS is_valid_record,
    CASE WHEN NOT is_valid_branch_id THEN 'Invalid or missing branch_id'
         WHEN NOT is_valid_branch_type THEN 'Invalid branch type'
         WHEN NOT is_valid_date THEN 'Invalid opening date' END AS quarantine_reason
  FROM br_flags
),
br_s AS (
  SELECT * FROM br_all_s WHERE _rn = 1
),
silver_branches AS (
  SELECT branch_id, branch_name, city, state, region, branch_type, branch_status, opening_date FROM br_s WHERE is_valid_record
),
acc_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trim(account_id) ORDER BY file_modified_at, file_name, account_id NULLS FIRST, customer_id NULLS FIRST, branch_id NULLS FIRST, account_type NULLS FIRST, account_status NULLS FIRST, currency NULLS FIRST, account_tier NULLS FIRST, opening_date NULLS FIRST, closing_date NULLS FIRST, interest_rate NULLS FIRST) AS _rn,
    row_number() OVER (ORDER BY file_modified_at, file_name, account_id NULLS FIRST, customer_id NULLS FIRST, branch_id NULLS FIRST, account_type NULLS FIRST, account_status NULLS FIRST, currency NULLS FIRST, account_tier NULLS FIRST, opening_date NULLS FIRST, closing_date NULLS FIRST, interest_rate NULLS FIRST) AS _ord FROM account_feed
),
acc_clean_rows AS (
  SELECT
    trim(account_id) AS account_id,
    trim(customer_id) AS customer_id,
    trim(branch_id) AS branch_id,
    array_to_string(list_transform(string_split(lower(trim(account_type)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS account_type,
    array_to_string(list_transform(string_split(lower(trim(account_status)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS account_status,
    upper(trim(currency)) AS currency,
    array_to_string(list_transform(string_split(lower(trim(account_tier)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS account_tier,
    CASE WHEN regexp_full_match(opening_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(opening_date, '%Y-%m-%d') AS DATE) END AS opening_date,
    CASE WHEN regexp_full_match(closing_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(closing_date, '%Y-%m-%d') AS DATE) END AS closing_date,
    try_cast(trim(interest_rate) AS DOUBLE) AS interest_rate,
    file_name, file_modified_at, _rn, _ord
  FROM acc_ranked
),
acc_flags AS (
  SELECT a.*,
    sc.customer_id IS NOT NULL AS is_valid_customer,
    sb.branch_id IS NOT NULL AS is_valid_branch,
    coalesce(a.account_type IN ('Savings', 'Current', 'Salary', 'Business'), false) AS is_valid_account_type,
    coalesce(a.account_status IN ('Active', 'Dormant', 'Closed'), false) AS is_valid_account_status,
    coalesce(a.opening_date IS NOT NULL AND a.opening_date <= DATE '2026-01-01' AND (a.closing_date IS NULL OR a.closing_date >= a.opening_date), false) AS is_valid_dates,
    coalesce(CASE WHEN a.account_status = 'Closed' THEN a.closing_date IS NOT NULL
                  WHEN a.account_status = 'Active' THEN a.closing_date IS NULL ELSE true END, false) AS is_valid_status_date
  FROM acc_clean_rows a
  LEFT JOIN silver_customers sc ON a.customer_id = sc.customer_id
  LEFT JOIN silver_branches sb ON a.branch_id = sb.branch_id
),
acc_all_s AS (
  SELECT *,
    is_valid_customer AND is_valid_branch AND is_valid_account_type AND is_valid_account_status AND is_valid_dates AND is_valid_status_date AS is_valid_record,
    CASE WHEN NOT is_valid_customer THEN 'Customer ID not found in customers table'
         WHEN NOT is_valid_branch THEN 'Branch ID not found in branches table'
         WHEN NOT is_valid_account_type THEN 'Invalid account type'
         WHEN NOT is_valid_account_status THEN 'Invalid account status'
         WHEN NOT is_valid_dates THEN 'Invalid account dates (opening/closing date)'
         WHEN NOT is_valid_status_date THEN 'Account status and closing date mismatch' END AS quarantine_reason
  FROM acc_flags
),
acc_s AS (
  SELECT * FROM acc_all_s WHERE _rn = 1
),
silver_accounts AS (
  SELECT account_id, customer_id, branch_id, account_type, account_status, currency, account_tier, opening_date, closing_date, interest_rate FROM acc_s WHERE is_valid_record
),
txn_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trim(transaction_id) ORDER BY file_modified_at, file_name, transaction_id NULLS FIRST, account_id NULLS FIRST, transaction_type NULLS FIRST, transaction_channel NULLS FIRST, transaction_status NULLS FIRST, currency NULLS FIRST, merchant_name NULLS FIRST, merchant_category NULLS FIRST, reference_number NULLS FIRST, amount NULLS FIRST, transaction_date NULLS FIRST, transaction_timestamp NULLS FIRST, created_at NULLS FIRST, narration NULLS FIRST) AS _rn,
    row_number() OVER (ORDER BY file_modified_at, file_name, transaction_id NULLS FIRST, account_id NULLS FIRST, transaction_type NULLS FIRST, transaction_channel NULLS FIRST, transaction_status NULLS FIRST, currency NULLS FIRST, merchant_name NULLS FIRST, merchant_category NULLS FIRST, reference_number NULLS FIRST, amount NULLS FIRST, transaction_date NULLS FIRST, transaction_timestamp NULLS FIRST, created_at NULLS FIRST, narration NULLS FIRST) AS _ord FROM txn_feed
),
txn_clean_rows AS (
  SELECT
    trim(transaction_id) AS transaction_id,
    trim(account_id) AS account_id,
    array_to_string(list_transform(string_split(lower(trim(transaction_type)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS transaction_type,
    trim(transaction_channel) AS transaction_channel,
    array_to_string(list_transform(string_split(lower(trim(transaction_status)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS transaction_status,
    upper(trim(currency)) AS currency,
    trim(merchant_name) AS merchant_name,
    array_to_string(list_transform(string_split(lower(trim(merchant_category)), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS merchant_category,
    trim(reference_number) AS reference_number,
    try_cast(trim(amount) AS DOUBLE) AS amount,
    CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END AS transaction_date,
    COALESCE(CASE WHEN regexp_full_match(transaction_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(transaction_timestamp, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(transaction_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})') THEN try_cast(transaction_timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) AS transaction_timestamp,
    COALESCE(CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})') THEN try_cast(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) AS created_at,
    narration AS narration,
    file_name, file_modified_at, _rn, _ord
  FROM txn_ranked
),
txn_flags AS (
  SELECT t.*,
    sa.account_id IS NOT NULL AS is_valid_account,
    sa.customer_id AS p_customer_id, sa.branch_id AS p_branch_id, sa.account_type AS p_account_type,
    sa.account_status AS p_account_status, sa.opening_date AS p_opening_date, sa.closing_date AS p_closing_date,
    coalesce(t.transaction_type IN ('Payment', 'Deposit', 'Transfer', 'Withdrawal', 'Fee', 'Interest Credit'), false) AS is_valid_transaction_type,
    coalesce(t.transaction_status IN ('Completed', 'Failed', 'Reversed'), false) AS is_valid_transaction_status,
    coalesce(t.transaction_channel IN ('Mobile', 'Internet Banking', 'Branch', 'ATM', 'System'), false) AS is_valid_channel,
    coalesce(t.amount IS NOT NULL AND t.amount > 0, false) AS is_valid_amount,
    coalesce(t.transaction_date IS NOT NULL AND t.transaction_date <= DATE '2026-01-01' AND t.transaction_timestamp IS NOT NULL, false) AS is_valid_dates
  FROM txn_clean_rows t
  LEFT JOIN silver_accounts sa ON t.account_id = sa.account_id
),
txn_all_s AS (
  SELECT *,
    is_valid_account AND is_valid_transaction_type AND is_valid_transaction_status AND is_valid_channel AND is_valid_amount AND is_valid_dates AS is_valid_record,
    CASE WHEN NOT is_valid_account THEN 'Account ID not found in accounts table'
         WHEN NOT is_valid_transaction_type THEN 'Invalid transaction type'
         WHEN NOT is_valid_transaction_status THEN 'Invalid transaction status'
         WHEN NOT is_valid_channel THEN 'Invalid transaction channel'
         WHEN NOT is_valid_amount THEN 'Invalid or missing amount'
         WHEN NOT is_valid_dates THEN 'Invalid transaction dates' END AS quarantine_reason
  FROM txn_flags
),
txn_s AS (
  SELECT * FROM txn_all_s WHERE _rn = 1
),
silver_transactions AS (
  SELECT transaction_id, account_id, transaction_type, transaction_channel, transaction_status, currency, merchant_name, merchant_category, reference_number, amount, transaction_date, transaction_timestamp, created_at, narration FROM txn_s WHERE is_valid_record
),
fact AS (
  SELECT transaction_id, account_id, p_customer_id AS customer_id, p_branch_id AS branch_id, transaction_type,
    transaction_channel, transaction_status, merchant_name, merchant_category, reference_number, amount, currency,
    transaction_date, transaction_timestamp,
    CAST(year(transaction_date) AS INTEGER) AS transaction_year,
    CAST(quarter(transaction_date) AS INTEGER) AS transaction_quarter,
    CAST(month(transaction_date) AS INTEGER) AS transaction_month,
    CAST(dayofweek(transaction_date) + 1 AS INTEGER) AS transaction_day_of_week,
    CAST(hour(transaction_timestamp) AS INTEGER) AS transaction_hour,
    p_account_type AS account_type,
    CASE WHEN transaction_status = 'Completed' THEN 1 ELSE 0 END AS is_successful,
    CASE WHEN transaction_status = 'Failed' THEN 1 ELSE 0 END AS is_failed,
    p_account_status AS acct_status, p_opening_date AS acct_opening, p_closing_date AS acct_closing
  FROM txn_s WHERE is_valid_record
),
dim_account AS (
  SELECT *, account_status = 'Active' AS is_active FROM silver_accounts
)
