"""Value-preserving casts from a file's column types to a table's declared types."""

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_FLOAT_TYPES = ("float", "double")
_TIMESTAMP_TYPES = ("timestamp", "timestamp_ntz")
# Each floating-point type represents every integer up to this limit exactly.
_MAX_EXACT_INTEGER = {"float": 2**24, "double": 2**53}

_PLAIN_DECIMAL_PATTERN = r"r'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z'"
_ISO_DATE_PATTERN = r"r'^[0-9]{4}-[0-9]{2}-[0-9]{2}\z'"


def _is_numeric_type(sql_type: str) -> bool:
    return sql_type in (*_INTEGER_TYPES, *_FLOAT_TYPES) or sql_type.startswith(
        "decimal"
    )


def get_safe_source_types(target: str) -> tuple[str, ...]:
    """Return the types that Spark's reader can losslessly widen to the target type."""
    for family in (_INTEGER_TYPES, _FLOAT_TYPES):
        if target in family:
            return family[: family.index(target) + 1]
    return _TIMESTAMP_TYPES if target in _TIMESTAMP_TYPES else (target,)


def resolve_read_type(source: str, target: str) -> str:
    """Return the type for the read schema. Any other type could misinterpret the stored values."""
    return target if source in get_safe_source_types(target) else source


def converted(value: str, source: str, target: str) -> str:
    """Build SQL that casts a value to the target type, or yields null if it doesn't fit.

    As an integer, 12.00 becomes 12 and 12.50 becomes null. Numeric strings must be plain decimals.
    """
    cast_expr = f"try_cast({value} AS {target})"
    if source == target:
        return value
    if source == "string" and target in _FLOAT_TYPES:
        can_cast = f"{value} RLIKE {_PLAIN_DECIMAL_PATTERN}"
    elif source == "string" and _is_numeric_type(target):
        scale = target.partition(",")[2].strip(" )") or "0"
        can_cast = f"{value} RLIKE {_PLAIN_DECIMAL_PATTERN} AND {value} NOT RLIKE '[.][0-9]{{{scale},}}[1-9]'"
        cast_expr = f"try_cast(try_cast({value} AS decimal(38, {scale})) AS {target})"
    elif source in _INTEGER_TYPES and target in _FLOAT_TYPES:
        can_cast = f"{value} BETWEEN -{_MAX_EXACT_INTEGER[target]} AND {_MAX_EXACT_INTEGER[target]}"
    elif _is_numeric_type(source) and _is_numeric_type(target):
        can_cast = (
            "true"
            if target in _FLOAT_TYPES
            else f"try_cast({cast_expr} AS {source}) = {value}"
        )
    elif source == "string" and target == "date":
        can_cast = f"{value} RLIKE {_ISO_DATE_PATTERN}"
    elif source == "binary" and target == "string":
        can_cast = f"is_valid_utf8({cast_expr})"
    elif "string" in (source, target) and "<" not in source + target:
        can_cast = "true"
    else:
        return f"CAST(NULL AS {target})"
    return f"CASE WHEN {can_cast} THEN {cast_expr} END"
