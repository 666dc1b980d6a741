WITH judged AS (
    SELECT
        'orders' AS table_name,
        o_orderstatus IS NULL AS undecided,
        [CASE
            WHEN o_orderstatus = 'P' THEN 'invalid_status'
            WHEN o_totalprice IS NULL THEN 'null_price'
        END] AS reasons
    FROM orders
    UNION ALL
    SELECT
        'lineitem',
        l_returnflag IS NULL OR l_tax IS NULL,
        [
            CASE WHEN l_returnflag = 'R' THEN 'returned' END,
            CASE WHEN l_tax = 0 THEN 'zero_tax' END,
            CASE WHEN l_extendedprice IS NULL THEN 'null_price' END
        ]
    FROM lineitem
),
routed AS (
    SELECT table_name, 'error' AS route, unnest(list_distinct(reasons)) AS error_reason FROM judged
    UNION ALL
    SELECT table_name, if(undecided, 'unrouted', 'clean'), NULL
    FROM judged
    WHERE list_count(reasons) = 0
)
SELECT table_name, route, error_reason, count(*) AS row_count FROM routed GROUP BY ALL
