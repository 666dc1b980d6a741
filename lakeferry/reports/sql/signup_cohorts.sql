WITH cohorts AS (
    SELECT
        customer_id,
        date_trunc('month', min(signup_date)) AS signup_month,
        count(*) OVER (PARTITION BY date_trunc('month', min(signup_date))) AS cohort_size
    FROM staging_customers
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT
    strftime(signup_month, '%Y-%m') AS cohort,
    date_diff('month', signup_month, check_in)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS active_share
FROM wide JOIN cohorts USING (customer_id)
WHERE status_label = 'CONFIRMED' AND check_in >= signup_month
GROUP BY 1, 2, 3
