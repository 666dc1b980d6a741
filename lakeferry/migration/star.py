"""Star schema whose dimension joins never drop or duplicate a clean booking.

Each natural key maps to exactly one member with a stable surrogate key. A member is *known* if it
has a clean row and *inferred* otherwise. Null natural keys map to the *unknown* member, key 0.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lakeferry.functions.sql import alias_exprs
from lakeferry.operators.gates import GateFailed
from lakeferry.operators.latest import latest
from lakeferry.operators.ordered import OrderedGroups
from lakeferry.operators.skew import HotKeys, spread_join
from lakeferry.plans.spec import TableSpec
from lakeferry.plans.travel import BOOKINGS, CUSTOMERS, HOTELS
from lakeferry.session import run_concurrently
from lakeferry.sources.frames import from_records
from lakeferry.sources.scratch import materialize_measured, scratch_scope
from lakeferry.sources.warehouse import CatalogTable, Warehouse

DIMENSIONS = {"customer": CUSTOMERS, "hotel": HOTELS}
UNKNOWN_KEY = 0


def get_dimension_table(warehouse: Warehouse, name: str) -> CatalogTable:
    """Return the ``customer`` or ``hotel`` dimension: key, member type and staging columns."""
    schema = {
        f"{name}_key": "bigint",
        "member": "string",
        **DIMENSIONS[name].staging_schema,
    }
    return warehouse.table("analytics", f"dim_{name}", schema)


def get_fact_table(warehouse: Warehouse) -> CatalogTable:
    """Return the bookings fact table, where surrogate keys replace customer and hotel ids."""
    keys = {spec.key: f"{name}_key" for name, spec in DIMENSIONS.items()}
    schema = {
        keys.get(name, name): dtype for name, dtype in BOOKINGS.staging_schema.items()
    }
    return warehouse.table("analytics", "fact_bookings", schema)


def _update_dimension(
    table: CatalogTable, spec: TableSpec, clean: DataFrame, bookings: DataFrame
) -> None:
    """Upsert dimension members, retaining those that are no longer referenced.

    Clean rows are deduplicated by natural key, keeping the row that sorts highest.
    """
    key = next(iter(table.schema))
    natural_key = spec.key
    known = latest(clean, [natural_key], list(spec.staging_schema)[1:])
    ids = table.read().select(natural_key, key)
    ids = ids.unionByName(
        clean.select(natural_key).union(bookings.select(natural_key)), True
    )
    members = (
        ids.dropna(subset=natural_key)
        .groupBy(natural_key)
        .agg(F.max(key).alias(key))
        .join(known.withColumn("member", lit("known")), natural_key, "left")
        .fillna({"member": "inferred"})
    )
    members, metrics = materialize_measured(
        members, "members", last=f"coalesce(max({key}), 0)"
    )

    numbered = OrderedGroups.of(members.filter(f"{key} IS NULL"), [], [natural_key])
    numbered = numbered.running("sum", _number="1").rows
    new_members = numbered.withColumn(key, col("_number") + metrics["last"]).select(
        *table.schema
    )
    unknown = from_records(
        table.spark, [{key: UNKNOWN_KEY, "member": "unknown"}], table.schema
    )
    table.replace(
        unknown.unionByName(members.dropna(subset=key)).unionByName(new_members)
    )


def build_star(
    warehouse: Warehouse, bookings: DataFrame, customers: DataFrame, hotels: DataFrame
) -> None:
    """Update both dimensions from the three clean tables, then overwrite the fact table.

    The facts are published only if their row count matches the bookings row count.
    """
    clean = {"customer": customers, "hotel": hotels}
    updates = [
        partial(
            _update_dimension,
            get_dimension_table(warehouse, name),
            spec,
            clean[name],
            bookings,
        )
        for name, spec in DIMENSIONS.items()
    ]
    with scratch_scope(warehouse.spark):
        *_, expected_count = run_concurrently(
            warehouse.spark, [*updates, bookings.count]
        )

    facts = bookings
    hot_keys = HotKeys(bookings, *([spec.key] for spec in DIMENSIONS.values()))
    for name, spec in DIMENSIONS.items():
        key_lookup = (
            get_dimension_table(warehouse, name).read().select(spec.key, f"{name}_key")
        )
        facts = spread_join(facts, key_lookup, [spec.key], "left", keys_like=hot_keys)
        facts = facts.fillna({f"{name}_key": UNKNOWN_KEY})
    table = get_fact_table(warehouse)
    batch = table.next_batch()
    written_count = table.stage(facts, batch, facts="count(*)")["facts"]
    if written_count != expected_count:
        raise GateFailed(
            f"{written_count} facts were made of {expected_count} clean bookings"
        )
    table.publish(batch, replace=True)


def read_star(warehouse: Warehouse) -> DataFrame:
    """Return the facts joined with their ``customer_*`` and ``hotel_*`` dimension columns."""
    joined = get_fact_table(warehouse).read()
    hot_keys = HotKeys(joined, *([f"{name}_key"] for name in DIMENSIONS))
    for name in DIMENSIONS:
        dim_df = get_dimension_table(warehouse, name).read()
        aliases = {f"{name}_{c.removeprefix(f'{name}_')}": c for c in dim_df.columns}
        dim_df = dim_df.select(*alias_exprs(**aliases))
        joined = spread_join(joined, dim_df, [f"{name}_key"], keys_like=hot_keys)
    return joined
