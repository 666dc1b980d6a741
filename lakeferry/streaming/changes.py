"""Streaming jobs for the booking change data capture (CDC) feed.

Changes can be out of order, days late or duplicated, and none may be dropped. These jobs
therefore set no watermark and store their results in tables that late changes can update.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, window

from lakeferry.cutover.changes import CHANGE_ORDER, IS_DELETE, latest_changes
from lakeferry.functions.dates import MICROS_PER_DAY, micros_between
from lakeferry.functions.sql import literal, alias_exprs
from lakeferry.functions.values import first_matching_label
from lakeferry.migration.enrich import WIDE_COLUMNS
from lakeferry.operators import routing
from lakeferry.operators.gates import ERROR_RATE, slo_verdict_sql
from lakeferry.operators.latest import earliest
from lakeferry.operators.listed import filter_by_ids
from lakeferry.operators.skew import HotKeys, spread_join
from lakeferry.plans.spec import ERROR_COLUMNS, Thresholds
from lakeferry.plans.travel import BOOKINGS
from lakeferry.sources.batches import BatchTable
from lakeferry.sources.frames import union_all
from lakeferry.sources.scratch import materialize, materialize_measured
from lakeferry.sources.warehouse import Warehouse
from lakeferry.streaming.base import StreamJob

_CHANGE_SCHEMA = {"change_id": "bigint", "changed_at": "timestamp"}
_MIN_BIGINT = -(2**63)
_MIN_CHANGED_AT_SQL = "min(if(signal <=> 'START', NULL, unix_micros(changed_at)))"
# These are never null in the clean dimensions, so a null means the lookup found no match.
_LOOKUP_COLUMNS = ["customer_email", "hotel_city"]


def _append_to_log(
    log: BatchTable, df: DataFrame, batch_id: int, sequence_expr: str
) -> DataFrame:
    """Append a batch to a log idempotently and read it back. A replay returns the same rows.

    Each commit marker stores the high-water mark of ``sequence_expr`` as ``highest``. Readers use
    it to skip older batches without opening them, so per-batch cost does not grow with the log.
    """
    if batch_id > log.progress("stream_batch"):
        log_batch = log.next_batch()
        max_expr = (
            f"greatest(max({sequence_expr}), {log.progress('highest', _MIN_BIGINT)})"
        )
        log.publish(
            log_batch,
            stream_batch=batch_id,
            **log.stage(df, log_batch, highest=max_expr),
        )
    return log.read_batches(log.batches()[-1:]).drop("batch_id")


def _deduplicate_changes(
    log: BatchTable, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Deduplicate changes within the batch and against the log, then log and return the new ones.

    IDs increase as changes are emitted, so only the tail of the log is read. Unlike streaming
    deduplication, this keeps no in-memory state and removes duplicates before the shuffle.
    """
    changes = batch_df.select(*log.schema).distinct()
    if log.batches():
        changes, metrics = materialize_measured(
            changes, "changes", lowest="min(change_id)"
        )
        if metrics["lowest"] is not None:
            logged_changes = log.read_batches(
                log.batches_since("highest", metrics["lowest"])
            )
            changes = changes.join(logged_changes, "change_id", "left_anti")
    return _append_to_log(log, changes, batch_id, "change_id")


class MergeChanges(StreamJob):
    """Upserts the current state of each changed booking, keeping deletes as tombstones.

    Spark's state store holds the latest change per booking, so per-batch cost does not grow with
    the number of bookings, and a stale change cannot overwrite newer data or undo a delete.
    """

    name = "merge_changes"
    output_mode = "update"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = {**BOOKINGS.columns, **_CHANGE_SCHEMA, "is_deleted": "boolean"}
        self.bookings = self._keyed("bookings", schema, BOOKINGS.key)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return latest_changes(stream_df)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.bookings.revisions.progress("stream_batch"):
            self.bookings.upsert(batch_df, stream_batch=batch_id)
        else:
            # The state store only commits once the batch has been fully consumed.
            batch_df.write.format("noop").mode("append").save()


class EnrichNewBookings(StreamJob):
    """Joins inserted bookings to the clean dimensions and quarantines failures with a reason."""

    name = "enrich_new_bookings"

    def __init__(self, warehouse: Warehouse, customers: DataFrame, hotels: DataFrame):
        super().__init__(warehouse)
        self.customers = customers.select(
            "customer_id", *alias_exprs(customer_email="email")
        )
        self.hotels = hotels.select("hotel_id", *alias_exprs(hotel_city="city"))
        self.inserts = self._log("inserts", {**_CHANGE_SCHEMA, **BOOKINGS.columns})
        output_columns = ("booking_id", "check_in", "price", "currency", "status_label")
        output_columns += ("customer_id", "customer_email", "hotel_id", "hotel_city")
        enriched_schema = {
            **_CHANGE_SCHEMA,
            **{name: WIDE_COLUMNS[name] for name in output_columns},
        }
        self.enriched = warehouse.table("analytics", "new_bookings", enriched_schema)
        id_schema = dict.fromkeys(
            ("change_id", "booking_id", "customer_id", "hotel_id"), "bigint"
        )
        self.set_aside = warehouse.table(
            "errors", "new_bookings_errors", {**id_schema, **ERROR_COLUMNS}
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter("change_type = 'insert'").select(*self.inserts.schema)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        inserts = _deduplicate_changes(self.inserts, batch_df, batch_id)
        joined = clean_df = routing.clean_rows(inserts, BOOKINGS, *_CHANGE_SCHEMA)
        hot_keys = HotKeys(clean_df, ["customer_id"], ["hotel_id"])
        for dimension, key in (
            (self.customers, "customer_id"),
            (self.hotels, "hotel_id"),
        ):
            lookup_df = materialize(
                filter_by_ids(dimension, clean_df.select(key).distinct()), "used"
            )
            joined = spread_join(
                joined,
                lookup_df,
                [key],
                "left",
                keys_like=hot_keys,
                lookup_repeats=True,
            )
        joined = materialize(joined, "joined")
        self.enriched.append(
            joined.dropna(subset=_LOOKUP_COLUMNS), stream_batch=batch_id
        )
        unmatched = joined.filter(
            " OR ".join(f"{name} IS NULL" for name in _LOOKUP_COLUMNS)
        )
        self.set_aside.append(
            self._explained(inserts, unmatched), stream_batch=batch_id
        )

    def _explained(self, inserts: DataFrame, unmatched: DataFrame) -> DataFrame:
        """Return the inserts that could not be enriched, each with an error reason."""
        now = datetime.now(UTC)

        def add_error_columns(df: DataFrame, reason: str) -> DataFrame:
            return df.select(
                "*", *alias_exprs(error_reason=reason, error_timestamp=literal(now))
            )

        unmatched_reason = (
            "if(customer_email IS NULL, 'no_clean_customer', 'no_clean_hotel')"
        )
        error_dfs = (
            routing.error_rows(inserts, BOOKINGS, now, "change_id"),
            add_error_columns(
                routing.unrouted_rows(inserts, BOOKINGS), "'null_' || null_column"
            ),
            add_error_columns(unmatched, unmatched_reason)
            .select(*self.set_aside.schema)
            .distinct(),
        )
        return union_all(df.select(*self.set_aside.schema) for df in error_dfs)


class ErrorRateGate(StreamJob):
    """Checks sliding windows of changes against the SLO. Failures are recorded, not raised."""

    name = "error_rate_gate"

    def __init__(
        self,
        warehouse: Warehouse,
        window_duration: str = "6 hours",
        slide_duration: str = "1 hour",
        thresholds: Thresholds = Thresholds(),
    ):
        super().__init__(warehouse)
        self.length = window_duration
        self.slide = slide_duration
        self.thresholds = thresholds
        self.counted = self._log(
            "counted", {**_CHANGE_SCHEMA, "clean": "boolean", "rejected": "boolean"}
        )
        schema = {
            "window_start": "timestamp",
            "window_end": "timestamp",
            "source_rows": "bigint",
            "staging_rows": "bigint",
            "error_rows": "bigint",
            "error_rate": "double",
            "slo": "string",
        }
        self.verdicts = self._keyed("verdicts", schema, "window_start")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        route_flags = alias_exprs(
            clean=routing.is_clean(BOOKINGS), rejected=routing.is_rejected(BOOKINGS)
        )
        return stream_df.filter(f"NOT {IS_DELETE}").select(
            *_CHANGE_SCHEMA, *route_flags
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        count_exprs = {
            "source_rows": "count(*)",
            "staging_rows": "count_if(clean)",
            "error_rows": "count_if(rejected)",
        }
        batch_counts = (
            _deduplicate_changes(self.counted, batch_df, batch_id)
            .groupBy(window("changed_at", self.length, self.slide))
            .agg(*alias_exprs(**count_exprs))
            .select(
                *alias_exprs(
                    window_start="window.start", window_end="window.end", touched="true"
                ),
                *count_exprs,
            )
        )
        updated_windows = (
            batch_counts.unionByName(self.verdicts.read(), allowMissingColumns=True)
            .groupBy("window_start", "window_end")
            .agg(
                *alias_exprs(
                    touched="any(touched)",
                    **{name: f"sum({name})" for name in count_exprs},
                )
            )
            .filter("touched")
            .select(
                "*",
                *alias_exprs(
                    error_rate=ERROR_RATE, slo=slo_verdict_sql(self.thresholds)
                ),
            )
        )
        self.verdicts.upsert(updated_windows, stream_batch=batch_id)


class PendingTimeouts(StreamJob):
    """Tracks each booking from its first pending change until it is settled or times out.

    Spark's state store holds each booking's first pending change. A late change can move that
    start time earlier and make an earlier settlement valid, so start and settlement events are also
    logged. Each batch looks back only one timeout before its oldest change. The clock is event time
    (the maximum ``changed_at`` seen), never wall-clock time, and is stored in the log's commit markers.
    """

    name = "pending_timeouts"
    output_mode = "update"

    def __init__(self, warehouse: Warehouse, timeout_micros: int = MICROS_PER_DAY):
        super().__init__(warehouse)
        self.timeout_micros = timeout_micros
        self.signals = self._log(
            "signals", {"booking_id": "bigint", **_CHANGE_SCHEMA, "signal": "string"}
        )
        schema = {
            "booking_id": "bigint",
            "pending_at": "timestamp",
            "settled_at": "timestamp",
            "outcome": "string",
        }
        self.outcomes = self._keyed("outcomes", schema, "booking_id")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        conditions = {
            "DELETED": IS_DELETE,
            "CONFIRMED": "booking_status = 1",
            "CANCELLED": "booking_status = 2",
            "PENDING": "booking_status = 3",
        }
        changes = stream_df.select(
            "booking_id",
            *_CHANGE_SCHEMA,
            *alias_exprs(signal=first_matching_label(conditions)),
        )
        start_events = earliest(
            changes.filter("signal = 'PENDING'"), ["booking_id"], CHANGE_ORDER
        )
        return changes.unionByName(start_events.withColumn("signal", lit("START")))

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df, metrics = materialize_measured(
            batch_df, "batch", oldest=_MIN_CHANGED_AT_SQL
        )
        if metrics["oldest"] is None:
            return
        pending_ids = (
            batch_df.filter("signal = 'PENDING'").select("change_id").distinct()
        )
        new_starts = batch_df.filter("signal = 'START'").join(
            pending_ids, "change_id", "left_semi"
        )
        new_events = batch_df.filter("signal IS DISTINCT FROM 'START'").unionByName(
            new_starts
        )
        logged_events = _append_to_log(
            self.signals, new_events, batch_id, "unix_micros(changed_at)"
        )

        clock = self.signals.progress("highest")
        previous_clock = self.outcomes.revisions.progress("clock", metrics["oldest"])
        lookback_start = min(metrics["oldest"], previous_clock) - self.timeout_micros
        recent_events = self.signals.read_batches(
            self.signals.batches_since("highest", lookback_start)
        )
        recent_events = recent_events.drop("batch_id")

        def is_timed_out(as_of_micros: int) -> str:
            return f"{as_of_micros} - unix_micros(pending_at) > {self.timeout_micros}"

        changed_bookings = logged_events.selectExpr(
            "booking_id", "true AS touched"
        ).distinct()
        affected = (
            earliest(
                recent_events.filter("signal = 'START'"), ["booking_id"], CHANGE_ORDER
            )
            .filter(f"unix_micros(changed_at) >= {lookback_start}")
            .select(
                "booking_id",
                *alias_exprs(pending_at="changed_at", pending_id="change_id"),
            )
            .join(changed_bookings, "booking_id", "left")
            .filter(
                f"touched OR {is_timed_out(clock)} AND NOT {is_timed_out(previous_clock)}"
            )
        )
        outcomes = self._outcomes(
            materialize(affected, "affected"), recent_events, is_timed_out(clock)
        )
        self.outcomes.upsert(outcomes, stream_batch=batch_id, notes={"clock": clock})

    def _outcomes(
        self, pending: DataFrame, events: DataFrame, timed_out_expr: str
    ) -> DataFrame:
        within_timeout = (
            "(changed_at > pending_at OR changed_at = pending_at AND change_id > pending_id) "
            f"AND {micros_between('pending_at', 'changed_at')} <= {self.timeout_micros}"
        )
        settlements = events.filter("signal NOT IN ('PENDING', 'START')")
        settlements = spread_join(
            settlements, pending, ["booking_id"], condition=within_timeout
        )
        first_settlements = earliest(
            settlements.select(*events.columns), ["booking_id"], CHANGE_ORDER
        )
        outcome_expr = f"coalesce(signal, if({timed_out_expr}, 'TIMED_OUT', 'OPEN'))"
        return pending.join(first_settlements, "booking_id", "left").select(
            "booking_id",
            "pending_at",
            *alias_exprs(settled_at="changed_at", outcome=outcome_expr),
        )
