"""Load the DuckDB reference SQL used to cross-check Spark query results.

Each query's SQL is stored next to its module, in ``sql/<query name>.sql``. It reads the input
tables as views of the same name and may use the layer CTEs in ``plans/sql/travel_layers.sql``.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def _get_sql_file(query: Callable) -> Traversable:
    return files(query.__module__.rpartition(".")[0]) / "sql" / f"{query.__name__}.sql"


def has_cross_check(query: Callable) -> bool:
    """Return whether the query has a reference SQL file."""
    return _get_sql_file(query).is_file()


def add_layer_ctes(sql: str) -> str:
    """Prepend the layer CTEs to ``sql`` to form a self-contained statement."""
    layer_ctes = (files("lakeferry.plans") / "sql" / "travel_layers.sql").read_text(
        "utf-8"
    )
    return f"{layer_ctes}SELECT * FROM (\n{sql})"


def load_cross_check_sql(query: Callable) -> str:
    """Load the SQL statement that produces the query's expected rows."""
    return add_layer_ctes(_get_sql_file(query).read_text("utf-8"))
