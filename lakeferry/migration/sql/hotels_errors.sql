SELECT * FROM error_hotels
