SELECT
    *,
    rank() OVER (ORDER BY nights DESC) AS nights_rank,
    sum(nights) OVER (ORDER BY nights DESC) / sum(nights) OVER () AS cumulative_share
FROM (
    SELECT
        customer_id,
        count(*) AS booking_rows,
        sum(stay_duration)::BIGINT AS nights,
        count(DISTINCT hotel_id) AS distinct_hotels,
        min(check_in) AS first_check_in,
        max(check_in) AS last_check_in
    FROM confirmed_stays
    GROUP BY customer_id
)
