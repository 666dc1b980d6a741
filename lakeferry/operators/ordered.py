"""Running totals, lookback windows and exact quantiles over groups of any size.

A plain window processes each group in one task. Here the rows are range-partitioned evenly,
each range gets its own window, and a small table of partial aggregates combines the ranges.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from lakeferry.functions.sql import join_quoted_names, alias_exprs, quote
from lakeferry.operators.skew import is_small
from lakeferry.sources.scratch import materialize

LOOK_BACK_BLOCK_ROWS = 100_000

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
# SQL templates that merge the aggregates of the preceding and current ranges; either may be null.
_COMBINE = {"sum": "coalesce({0} + {1}, {0}, {1})", "max": "greatest({0}, {1})"}


def _partition_by(keys: Sequence[str]) -> str:
    return f"PARTITION BY {join_quoted_names(keys)}" if keys else ""


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    in_ranges: bool

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Range-partition the rows, unless they are small enough for a single task."""
        if is_small(rows):
            return cls(rows, keys, order_by, in_ranges=False)
        partitioned_df = rows.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
        # Range boundaries are sampled, so materialize the result to keep them stable when reused.
        return cls(
            materialize(partitioned_df, "ranges"), keys, order_by, in_ranges=True
        )

    def running(self, agg_func: str, **values: str) -> "OrderedGroups":
        """Add each value's running ``sum`` or ``max``, and the group-wide one as ``<name>_total``."""
        partition_clause = _partition_by(
            [*self.keys, "_range"] if self.in_ranges else self.keys
        )
        window_exprs = {}
        for name, sql in values.items():
            window_prefix = f"{agg_func}({sql}) OVER ({partition_clause}"
            window_exprs[name] = (
                f"{window_prefix} ORDER BY {join_quoted_names(self.order)} {_CUMULATIVE_FRAME})"
            )
            window_exprs[f"{name}_total"] = f"{window_prefix})"
        windowed_df = self.rows.select("*", *alias_exprs(**window_exprs))
        if not self.in_ranges:
            return replace(self, rows=windowed_df)

        offsets_df = self._carried(agg_func, values)
        join_condition = " AND ".join(
            f"{quote(key)} <=> {quote('_piece_' + key)}"
            for key in (*self.keys, "_range")
        )
        combined_exprs = {}
        for name in values:
            combined_exprs[name] = expr(
                _COMBINE[agg_func].format(name, f"_before_{name}")
            )
            combined_exprs[f"{name}_total"] = expr(
                f"coalesce(_all_{name}, {name}_total)"
            )
        joined_df = windowed_df.join(
            broadcast(offsets_df), expr(join_condition), "left"
        )
        return replace(
            self, rows=joined_df.withColumns(combined_exprs).drop(*offsets_df.columns)
        )

    def _carried(self, agg_func: str, values: dict[str, str]) -> DataFrame:
        """Return the preceding-range and group-wide aggregates for groups that span ranges.

        Only a range's first and last groups can span ranges, so each range yields at most two rows.
        """
        partial_exprs = {
            f"_part_{name}": f"{agg_func}({sql})" for name, sql in values.items()
        }
        partials_df = self.rows.groupBy(*self.keys, "_range").agg(
            *alias_exprs(**partial_exprs)
        )
        partition_clause = _partition_by(self.keys)
        select_exprs = {f"_piece_{key}": quote(key) for key in (*self.keys, "_range")}
        for name in values:
            window_prefix = f"{agg_func}(_part_{name}) OVER ({partition_clause}"
            select_exprs[f"_before_{name}"] = (
                f"{window_prefix} ORDER BY _range {_PRECEDING_FRAME})"
            )
            select_exprs[f"_all_{name}"] = f"{window_prefix})"
        offsets_df = partials_df.select(
            *alias_exprs(**select_exprs, _pieces=f"count(*) OVER ({partition_clause})")
        )
        return offsets_df.filter("_pieces > 1")

    def look_back(self, value: str, window_size: int, name: str) -> DataFrame:
        """Add an array column of the non-null values from the preceding ``window_size`` rows.

        Rows are numbered and split into blocks, with each block's last rows copied into the next.
        """
        block_size = max(LOOK_BACK_BLOCK_ROWS, window_size)
        current_block, overlap_block = (
            f"(_position - 1 + {offset}) DIV {block_size}"
            for offset in (0, window_size)
        )
        numbered_df = self.running("sum", _position="1").rows
        blocks_df = numbered_df.selectExpr(
            "*", f"explode(sequence({current_block}, {overlap_block})) AS _block"
        )
        window = (
            f"{_partition_by([*self.keys, '_block'])} ORDER BY _position "
            f"ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING"
        )
        windowed_df = blocks_df.select(
            "*", *alias_exprs(**{name: f"collect_list({value}) OVER ({window})"})
        )
        temp_columns = ("_range", "_position", "_position_total", "_block")
        return windowed_df.filter(f"_block = {current_block}").drop(*temp_columns)


def with_cumulative_weights(
    histogram_df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: str
) -> DataFrame:
    """Add cumulative weights for the quantiles below; ``order_by`` must start with the value."""
    return (
        OrderedGroups.of(histogram_df, keys, order_by).running("sum", _rank=weight).rows
    )


def percentile(value: str, percent: int) -> str:
    """Return SQL for the smallest value with at least ``percent`` of the weight at or below it."""
    return (
        f"min(if(_rank > 0 AND _rank * 100 >= _rank_total * {percent}, {value}, NULL))"
    )


def median(value: str) -> str:
    """Return SQL for the median: the middle value, or the mean of the middle two."""
    upper_median = f"min(if(_rank * 2 > _rank_total, {value}, NULL))"
    return f"{percentile(value, 50)} / 2 + {upper_median} / 2"
