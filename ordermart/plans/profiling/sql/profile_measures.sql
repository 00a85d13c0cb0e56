-- uses: typed_order_lines
SELECT measure_name,
       count(v) AS value_count,
       min(v) AS min_value,
       quantile_cont(v, 0.25) AS p25,
       quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75,
       max(v) AS max_value,
       avg(v) AS mean_value,
       stddev_samp(v) AS std_dev
FROM unnest(['sales_amount', 'profit', 'quantity', 'discount']) AS measures (measure_name)
LEFT JOIN (SELECT measure_name, measured::DOUBLE AS v
           FROM typed_order_lines
           UNPIVOT (measured FOR measure_name IN (sales_amount, profit, quantity, discount)))
     USING (measure_name)
GROUP BY measure_name
