SELECT row_id, feed_id, * EXCLUDE (row_id, feed_id, changed_at),
       count(DISTINCT feed_id) OVER (PARTITION BY row_id) AS version_count
FROM order_feed
WHERE row_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, feed_id DESC) = 1
