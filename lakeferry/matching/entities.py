"""Entity resolution for customers, hotels and bookings."""

from pyspark.sql import DataFrame

from lakeferry.cutover.changes import CHANGE_ORDER
from lakeferry.functions.dates import parse_date
from lakeferry.functions.sql import alias_exprs
from lakeferry.functions.values import normalize_text
from lakeferry.operators.chains import find_roots
from lakeferry.operators.components import connected_components
from lakeferry.operators.edit_join import find_similar_texts
from lakeferry.operators.latest import latest
from lakeferry.operators.skew import spread_join
from lakeferry.sources.scratch import materialize
from lakeferry.sources.warehouse import CatalogTable, Warehouse

# Emails under this reserved domain are placeholders shared by unrelated customers.
PLACEHOLDER_DOMAIN = ".invalid"


def get_identity_table(warehouse: Warehouse) -> CatalogTable:
    """Return the table that maps each legacy customer id to its master id."""
    schema = {"customer_id": "bigint", "master_id": "bigint", "cluster_size": "bigint"}
    return warehouse.table("analytics", "customer_identities", schema)


def _build_account_edges(customers: DataFrame) -> DataFrame:
    """Link each account to the lowest id with the same match key, avoiding all-pairs edges."""
    email_key = f"if(endswith(email, '{PLACEHOLDER_DOMAIN}'), NULL, 'email ' || email)"
    signup_name_key = (
        f"if({parse_date('signup_date')} IS NULL, NULL, signup_date || ' ' || name)"
    )
    normalized_columns = alias_exprs(
        name=normalize_text("name"), email=normalize_text("email")
    )
    match_keys = (
        customers.select("customer_id", "signup_date", *normalized_columns)
        .select(
            "customer_id",
            *alias_exprs(trait=f"explode(array({email_key}, {signup_name_key}))"),
        )
        .filter("trait IS NOT NULL")
    )
    shared_keys = (
        match_keys.groupBy("trait")
        .agg(*alias_exprs(lowest="min(customer_id)", highest="max(customer_id)"))
        .filter("lowest < highest")
        .drop("highest")
    )
    edges = spread_join(
        match_keys, materialize(shared_keys, "shared-traits"), ["trait"]
    )
    return edges.select(*alias_exprs(left="lowest", right="customer_id"))


def cluster_identities(raw_customers: DataFrame) -> DataFrame:
    """Return each customer id with its master id (the lowest in its cluster) and cluster size.

    Accounts are in the same cluster if they share an email, or a name and a valid signup date,
    either directly or transitively.
    """
    customers = raw_customers.filter("customer_id IS NOT NULL")
    members = connected_components(_build_account_edges(customers)).toDF(
        "customer_id", "component"
    )
    clusters = members.groupBy("component").agg(
        *alias_exprs(master="min(customer_id)", size="count(*)")
    )
    return (
        customers.select("customer_id")
        .distinct()
        .join(spread_join(members, clusters, ["component"]), "customer_id", "left")
        .select(
            "customer_id",
            *alias_exprs(
                master_id="coalesce(master, customer_id)",
                cluster_size="coalesce(size, 1)",
            ),
        )
    )


def find_similar_hotels(raw_hotels: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return pairs of same-city hotel ids whose names are within edit distance ``max_edits``."""
    join_keys = ["block", "text"]
    listings = raw_hotels.select(
        "hotel_id",
        *alias_exprs(block=normalize_text("city"), text=normalize_text("name")),
    )
    listings = materialize(listings.dropna().distinct(), "listings")
    name_counts = listings.groupBy(*join_keys).agg(*alias_exprs(ids="count(*)"))
    exact_matches = name_counts.filter("ids > 1").select(
        *join_keys, *alias_exprs(other_text="text", edits="0")
    )
    matches = materialize(
        find_similar_texts(name_counts.drop("ids"), max_edits).unionByName(
            exact_matches
        ),
        "matches",
    )

    other_listings = listings.select(
        *alias_exprs(other_id="hotel_id"), "block", *alias_exprs(other_text="text")
    )
    matched_listings = spread_join(listings, matches, join_keys)
    pairs = spread_join(
        other_listings,
        matched_listings,
        ["block", "other_text"],
        condition="hotel_id <> other_id",
    )
    ordered_ids = alias_exprs(
        hotel_id="least(hotel_id, other_id)",
        other_hotel_id="greatest(hotel_id, other_id)",
    )
    return pairs.groupBy(*ordered_ids).agg(*alias_exprs(edits="min(edits)"))


def resolve_rebooking_chains(changes: DataFrame) -> DataFrame:
    """Return each rebooking's parent, root booking, hop count to the root and cycle flag."""
    rebookings = changes.filter("replaces_id IS NOT NULL").select(
        *alias_exprs(node="booking_id", parent="replaces_id"), *CHANGE_ORDER
    )
    return find_roots(latest(rebookings, ["node"], CHANGE_ORDER)).select(
        *alias_exprs(
            booking_id="node",
            parent_id="parent",
            root_id="root",
            hops="int(hops)",
            has_loop="root IS NULL",
        )
    )
