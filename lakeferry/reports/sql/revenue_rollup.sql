SELECT
    CASE grouping(hotel_city, check_in_month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'city' ELSE 'currency'
    END AS grain,
    currency, hotel_city, check_in_month,
    count(*) AS booking_rows,
    sum(price) AS revenue,
    count(DISTINCT customer_id) AS distinct_customers
FROM (SELECT *, coalesce(in_month, 'unknown') AS check_in_month FROM wide)
WHERE status_label = 'CONFIRMED'
GROUP BY currency, ROLLUP (hotel_city, check_in_month)
