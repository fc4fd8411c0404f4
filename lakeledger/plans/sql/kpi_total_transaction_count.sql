SELECT count(transaction_id) AS total_successful_transaction FROM fact WHERE is_successful = 1
