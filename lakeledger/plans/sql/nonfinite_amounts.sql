SELECT transaction_id, account_id, transaction_status, amount FROM silver_transactions
WHERE isnan(amount) OR amount = 'Infinity'::DOUBLE
