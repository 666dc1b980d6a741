SELECT * FROM error_bookings
