SELECT * FROM staging_bookings
