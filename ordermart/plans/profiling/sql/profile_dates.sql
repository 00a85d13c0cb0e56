-- uses: parsed_lines, calendar_days
SELECT min(ordered) AS first_order_date,
       max(ordered) AS last_order_date,
       min(shipped) AS first_ship_date,
       max(shipped) AS last_ship_date,
       (SELECT count(*) FROM calendar_days) AS calendar_days,
       avg(shipped - ordered) AS avg_ship_days,
       min(shipped - ordered)::INTEGER AS min_ship_days,
       max(shipped - ordered)::INTEGER AS max_ship_days,
       count(*) FILTER (shipped < ordered) AS ship_before_order
FROM parsed_lines
