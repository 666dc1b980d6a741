"""The migration plan for orders and line items, showing that new tables need only configuration."""

from lakeferry.plans.spec import TableSpec

ORDERS = TableSpec(
    name="orders",
    columns={
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderstatus": "string",
        "o_totalprice": "double",
        "o_orderdate": "timestamp_ntz",
        "o_orderpriority": "string",
    },
    rules={
        "invalid_status": "o_orderstatus = 'P'",
        "null_price": "o_totalprice IS NULL",
    },
    mode="first",
    required=("o_orderstatus",),
)

LINE_ITEMS = TableSpec(
    name="lineitem",
    columns={
        "l_orderkey": "bigint",
        "l_partkey": "bigint",
        "l_suppkey": "bigint",
        "l_linenumber": "int",
        "l_quantity": "double",
        "l_extendedprice": "double",
        "l_discount": "double",
        "l_tax": "double",
        "l_returnflag": "string",
        "l_linestatus": "string",
        "l_shipdate": "timestamp_ntz",
    },
    rules={
        "returned": "l_returnflag = 'R'",
        "zero_tax": "l_tax = 0",
        "null_price": "l_extendedprice IS NULL",
    },
    required=("l_returnflag", "l_tax"),
)

ORDER_TABLES = (ORDERS, LINE_ITEMS)
