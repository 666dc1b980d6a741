"""Table specifications that configure quality gates, row routing and loading."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from lakeferry.functions.sql import Schema

ERROR_COLUMNS = {"error_reason": "string", "error_timestamp": "timestamp"}


@dataclass(frozen=True)
class TableSpec:
    """Per-table migration configuration.

    Each raw row takes exactly one route. It is *rejected* if it violates a rule, otherwise
    *unrouted* if a required column is null, otherwise *clean*.

    Attributes:
        name: the table name in every zone and layer.
        columns: the expected raw columns and their types.
        rules: maps each error reason to a SQL predicate that flags violations. A null result is
            not a violation.
        mode: ``all`` emits an error row for each violated rule, ``first`` only for the first.
        required: columns that must be non-null for a row to be validated.
        staging: the schema of clean rows; defaults to the raw schema. A value that can't be cast
            to its type becomes null.
        derived: SQL expressions over the raw row for computed staging columns.
        error_extras: staging columns included in error rows alongside the raw values.
        not_null: staging columns with a NOT NULL constraint enforced on warehouse load.
        min_rows: the minimum row count for an export to be considered complete.
    """

    name: str
    columns: Schema
    rules: Mapping[str, str] = field(default_factory=dict)
    mode: str = "all"
    required: Sequence[str] = ()
    staging: Schema | None = None
    derived: Mapping[str, str] = field(default_factory=dict)
    error_extras: Sequence[str] = ()
    not_null: Sequence[str] = ()
    min_rows: int = 1

    def __post_init__(self):
        # The name becomes a directory that gets overwritten, next to the shared errors directory.
        if not self.name.isidentifier() or self.name == "errors":
            raise ValueError(f"{self.name!r} can't be the name of a table")
        if self.mode not in ("all", "first"):
            raise ValueError(
                f"{self.name}: mode must be 'all' or 'first', not {self.mode!r}"
            )
        unknown_columns = [name for name in self.required if name not in self.columns]
        staging_columns = (*self.derived, *self.error_extras, *self.not_null)
        unknown_columns += [
            name for name in staging_columns if name not in self.staging_schema
        ]
        if unknown_columns:
            raise ValueError(f"{self.name}: unknown columns {unknown_columns}")

    @property
    def key(self) -> str:
        """The id column, which is always first. Exports may contain duplicate or null ids."""
        return next(iter(self.columns))

    @property
    def staging_schema(self) -> Schema:
        """The schema of clean rows."""
        return self.staging or self.columns

    @property
    def error_schema(self) -> Schema:
        """The schema of error rows."""
        extras = {name: self.staging_schema[name] for name in self.error_extras}
        return {**self.columns, **extras, **ERROR_COLUMNS}

    def to_json(self) -> str:
        """Serialize the specification to JSON for review and version control."""
        return json.dumps(asdict(self), indent=2, ensure_ascii=False)

    @classmethod
    def from_json(cls, text: str) -> "TableSpec":
        """Deserialize the output of ``to_json``. Omitted fields use their defaults."""
        fields = json.loads(text)
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in fields.items()}
        )


@dataclass(frozen=True)
class Thresholds:
    """SLO thresholds for a load. Both limits are inclusive and compared without rounding."""

    min_row_ratio: float = 0.90
    max_error_rate: float = 0.10
