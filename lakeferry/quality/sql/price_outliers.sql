WITH priced AS (
    SELECT
        booking_id, hotel_id, currency,
        price / stay_duration AS nightly_price,
        median(price / stay_duration) OVER peers AS median_price
    FROM staging_bookings
    WHERE hotel_id IS NOT NULL AND currency IS NOT NULL
        AND isfinite(price) AND price > 0 AND stay_duration BETWEEN 1 AND 365
    WINDOW peers AS (PARTITION BY hotel_id, currency)
    QUALIFY count(*) OVER peers >= 5
)
SELECT *, if(nightly_price > median_price, 'high', 'low') AS direction
FROM priced
WHERE nightly_price > median_price * 10 OR nightly_price < median_price / 10
