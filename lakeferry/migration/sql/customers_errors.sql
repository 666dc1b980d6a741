SELECT * FROM error_customers
