-- uses: parsed_lines
SELECT strftime(full_date, '%Y%m%d')::BIGINT AS date_key,
       full_date,
       day(full_date)::INTEGER AS day_number,
       dayname(full_date) AS day_name,
       month(full_date)::INTEGER AS month_number,
       monthname(full_date) AS month_name,
       quarter(full_date)::INTEGER AS quarter_number,
       year(full_date)::INTEGER AS year_number,
       week(full_date)::INTEGER AS week_number,
       (isodow(full_date) > 5)::INTEGER AS is_weekend
FROM (SELECT unnest(generate_series(min(least(ordered, shipped)), max(greatest(ordered, shipped)),
                                    INTERVAL 1 DAY))::DATE AS full_date
      FROM parsed_lines)
