SELECT
    hotel_id, night,
    count(*) AS rooms,
    count(*) FILTER (night = check_in) AS arrivals,
    count(*) FILTER (night + 1 = check_out) AS last_nights
FROM (SELECT *, check_in + unnest(range(stay_duration))::INTEGER AS night FROM confirmed_stays)
GROUP BY ALL
