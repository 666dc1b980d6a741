WITH priced AS (
    SELECT booking_id, check_in, upper(trim(currency, ' ')) AS currency, price FROM staging_bookings
),
rated AS (
    SELECT
        priced.*, rate.rate_date, if(priced.currency = 'USD', 1, rate.usd_per_unit) AS usd_per_unit
    FROM priced
    LEFT JOIN LATERAL (
        SELECT rate_date, usd_per_unit
        FROM fx_rates AS fx
        WHERE fx.currency = priced.currency AND fx.currency <> 'USD'
            AND fx.rate_date <= priced.check_in AND isfinite(usd_per_unit) AND usd_per_unit > 0
        ORDER BY rate_date DESC, rate_id DESC
        LIMIT 1
    ) AS rate ON true
)
SELECT *, price * usd_per_unit AS price_usd FROM rated
