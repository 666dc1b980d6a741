WITH rejected AS (
    SELECT customer_id, email, signup_date AS signup_text, trim(signup_date, ' ') AS bare
    FROM error_customers
    WHERE error_reason = 'invalid_date_format'
),
parsed AS (
    SELECT
        *,
        CASE
            WHEN bare SIMILAR TO '[0-9]{8}' THEN try_strptime(bare, '%Y%m%d')
            WHEN bare SIMILAR TO '[0-9]{4}/[0-9]{2}/[0-9]{2}' THEN try_strptime(bare, '%Y/%m/%d')
            WHEN bare SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' THEN try_strptime(bare, '%Y-%m-%d')
            WHEN bare SIMILAR TO '[0-9]{2}-[0-9]{2}-[0-9]{4}' THEN try_strptime(bare, '%d-%m-%Y')
        END::DATE AS day
    FROM rejected
)
SELECT
    customer_id, email, signup_text,
    CASE WHEN year(day) > 0 THEN day END AS signup_date,
    CASE
        WHEN signup_date IS NULL THEN 'invalid_date_format'
        WHEN email IS NULL THEN 'null_email'
        ELSE 'recovered'
    END AS outcome
FROM parsed
