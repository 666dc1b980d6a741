SELECT
    ['both', 'stars', 'currency', 'total'][grouping(hotel_star_rating, currency) + 1] AS grain,
    hotel_star_rating, currency,
    count(*) FILTER (status_label = 'CONFIRMED') AS confirmed_rows,
    count(*) FILTER (status_label = 'CANCELLED') AS cancelled_rows,
    count(*) FILTER (status_label = 'PENDING') AS pending_rows,
    count(*) FILTER (status_label IS NULL) AS other_rows,
    cancelled_rows / nullif(confirmed_rows + cancelled_rows, 0) AS cancellation_rate
FROM wide
GROUP BY CUBE (hotel_star_rating, currency)
HAVING count(*) > 0
