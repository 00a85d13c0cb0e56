WITH seen AS (
    SELECT * FROM order_feed
    WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND segment IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, feed_id DESC) = 1
)
SELECT customer_id,
       coalesce(seen.customer_name, known.customer_name) AS customer_name,
       coalesce(seen.segment, known.segment) AS segment,
       CASE WHEN known.customer_key IS NULL THEN 'inserted'
            WHEN seen.customer_name <> known.customer_name OR seen.segment <> known.segment
            THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM dim_customer AS known
FULL JOIN seen USING (customer_id)
