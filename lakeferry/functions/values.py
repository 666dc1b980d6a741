"""SQL expressions for lookups, labels, numeric checks and row hashes."""

from collections.abc import Iterable, Mapping

from lakeferry.functions.sql import literal, quote


def map_value(value: str, mapping: Mapping) -> str:
    """Look up a value in a small static mapping; unmapped values yield null."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {literal(label)}" for key, label in mapping.items()
    )
    return f"CASE {value} {cases} END"


def is_in(value: str, allowed: Iterable) -> str:
    """Check whether the value is one of the given constants."""
    literals = ", ".join(map(literal, allowed))
    return f"{value} IN ({literals})" if literals else "false"


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Return the label of the first true condition. Null conditions are treated as false."""
    cases = " ".join(
        f"WHEN {sql} THEN {literal(label)}" for label, sql in conditions.items()
    )
    default = f"string({literal(otherwise)})"
    return f"CASE {cases} ELSE {default} END" if cases else default


def all_matching_labels(conditions: Mapping[str, str]) -> str:
    """Return an array of the labels of all true conditions, in the order given."""
    empty_array = "CAST(array() AS ARRAY<STRING>)"
    label_arrays = [
        f"if({sql}, array({literal(label)}), {empty_array})"
        for label, sql in conditions.items()
    ]
    return f"concat({', '.join(label_arrays)})" if label_arrays else empty_array


def is_finite(number: str) -> str:
    """Check that the number is neither infinite nor NaN, which Spark sorts above every number."""
    return f"abs({number}) < double('Infinity')"


def is_positive(number: str) -> str:
    """Check whether the number is finite and greater than zero."""
    return f"({number} > 0 AND {is_finite(number)})"


def normalize_text(text: str) -> str:
    """Trim and lowercase a string, returning null if the result is empty."""
    return f"nullif(lower(trim({text})), '')"


def row_hash(columns: Iterable[str], *seeds: str | int) -> str:
    """Compute a 64-bit row hash that is sensitive to the position of nulls.

    ``xxhash64`` alone skips nulls, so (null, 5) and (5, null) would collide.
    """
    hash_args = [literal(seed) for seed in seeds]
    hash_args += [f"isnull({quote(name)}), {quote(name)}" for name in columns]
    return f"xxhash64({', '.join(hash_args)})"
