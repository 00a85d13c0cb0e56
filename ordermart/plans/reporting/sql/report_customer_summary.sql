-- uses: customer_account_summaries
SELECT * EXCLUDE (customer_id)
FROM customer_account_summaries
WHERE customer_id = 'WC-10000'
