SELECT customer_id, first_name, last_name, email, phone, address, date_of_birth, kyc_level
FROM cust_all_s WHERE is_valid_record
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ord DESC) = 1
