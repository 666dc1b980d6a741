"""Inject defects into a known number of rows to test the quality gates and error routing."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lakeferry.functions.sql import literal, alias_exprs, quote
from lakeferry.operators.sampling import build_sample_filters, with_random_draws
from lakeferry.sources.scratch import materialize


@dataclass(frozen=True)
class Defect:
    """A defect that overwrites ``column`` in exactly ``rows`` rows, split evenly over ``values``."""

    name: str
    column: str
    rows: int
    values: Sequence = (None,)

    def running_counts(self) -> list[int]:
        """Return cumulative row counts for the first value, the first two values, and so on."""
        rows_per_value, remainder = divmod(self.rows, len(self.values))
        return [
            rows_per_value * n + min(n, remainder)
            for n in range(1, len(self.values) + 1)
        ]


def mark_defects(df: DataFrame, defects: Sequence[Defect], seed: int = 42) -> DataFrame:
    """Add ``<name>_hit`` and ``new_<name>`` for each defect, leaving existing columns unchanged.

    Rows are sampled uniformly and independently for each defect, so defects may overlap. The
    result is deterministic for a given input and seed, regardless of row order or partitioning.
    """
    with_draws = materialize(
        with_random_draws(df, [f"_{defect.name}" for defect in defects], seed), "draws"
    )
    sample_specs = [
        (f"_{defect.name}", count)
        for defect in defects
        for count in defect.running_counts()
    ]
    sample_filters = dict(
        zip(sample_specs, build_sample_filters(with_draws, sample_specs))
    )

    hit_flags, new_values = {}, {}
    for defect in defects:
        conditions = [
            sample_filters[f"_{defect.name}", count]
            for count in defect.running_counts()
        ]
        cases = " ".join(
            f"WHEN {sql} THEN {literal(v)}" for sql, v in zip(conditions, defect.values)
        )
        hit_flags[f"{defect.name}_hit"] = conditions[-1]
        new_values[f"new_{defect.name}"] = (
            f"CASE {cases} ELSE {quote(defect.column)} END"
        )
    return with_draws.select(
        *map(quote, df.columns), *alias_exprs(**hit_flags, **new_values)
    )


def apply_marked_defects(marked: DataFrame, defects: Sequence[Defect]) -> DataFrame:
    """Apply the replacement values from ``mark_defects`` and restore the original schema."""
    corrupted = marked.withColumns({d.column: marked[f"new_{d.name}"] for d in defects})
    return corrupted.drop(
        *(name for d in defects for name in (f"{d.name}_hit", f"new_{d.name}"))
    )


def apply_defects(
    df: DataFrame, defects: Sequence[Defect], seed: int = 42
) -> DataFrame:
    """Return ``df`` with the defects injected."""
    return apply_marked_defects(mark_defects(df, defects, seed), defects)
