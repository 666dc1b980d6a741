SELECT * FROM staging_hotels
