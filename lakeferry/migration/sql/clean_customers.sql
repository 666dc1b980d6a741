SELECT * FROM staging_customers
