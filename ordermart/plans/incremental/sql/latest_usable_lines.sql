SELECT *
FROM (SELECT * FROM order_feed WHERE COLUMNS(*) IS NOT NULL)
WHERE quantity >= 1 AND sales_amount >= 0 AND discount BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, feed_id DESC) = 1
