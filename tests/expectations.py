"""Brute-force reference implementations and accuracy bounds for queries with no SQL equivalent.

Each check is named after its query and takes the query result and the data folder.
"""

import math
import re
from collections import Counter, defaultdict
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from lakeferry.crosscheck import add_layer_ctes
from lakeferry.sources import schemas
from tests.support import assert_same_rows, run_sql, to_sorted_tuples

BOOKING_COLUMNS = list(schemas.BOOKINGS)
CUTOFF_DATE = date(2024, 1, 1)
ELIGIBLE_STAYS_SQL = """(
    SELECT DISTINCT * FROM source_bookings
    WHERE booking_status IN (1, 2, 3) AND nights BETWEEN 1 AND 365
)"""


def _rows(folder: str, sql: str) -> list[tuple]:
    return to_sorted_tuples(run_sql(folder, add_layer_ctes(sql)))


@dataclass
class LandedFile:
    file_id: int
    delivery_id: int
    file_path: str
    landed_at: datetime
    content: bytes
    footer: pq.ParquetFile | None = None
    problem: str | None = None
    rows: tuple = ()


def _cast_value(value, column: str):
    if isinstance(value, str) and schemas.BOOKINGS[column] != "string":
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value):
            raise ArithmeticError(value)
        return float(value) if column == "price" else int(value)
    return value


def _read_landed_files(folder: str) -> list[LandedFile]:
    """Parse each landed file individually and return the files in arrival order."""
    files = [
        LandedFile(**row) for row in run_sql(folder, "FROM booking_files").to_pylist()
    ]
    for file in files:
        try:
            file.footer = pq.ParquetFile(pa.BufferReader(file.content))
            records = [
                {k.lower(): v for k, v in r.items()}
                for r in file.footer.read().to_pylist()
            ]
            file.rows = [
                tuple(_cast_value(r.get(c), c) for c in BOOKING_COLUMNS)
                for r in records
            ]
        except (pa.ArrowException, OSError):
            file.problem = "unreadable"
        except ArithmeticError:
            file.problem = "bad_value"
    return sorted(files, key=lambda file: (file.landed_at, file.file_id))


def _group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def _simulate_idempotent_load(folder: str) -> list[tuple[LandedFile, str, int]]:
    seen, outcomes = set(), []
    for file in _read_landed_files(folder):
        is_duplicate = (file.file_path, file.content) in seen
        status = (
            "BAD" if file.problem else "ALREADY_LOADED" if is_duplicate else "LOADED"
        )
        outcomes.append((file, status, len(file.rows) if status == "LOADED" else 0))
        seen.add((file.file_path, file.content))
    return outcomes


def match_by_name(result, folder):
    assert_same_rows(
        result,
        [(f.file_id, *row) for f in _read_landed_files(folder) for row in f.rows],
    )


def load_skip_bad_files(result, folder):
    expected = []
    for file in _read_landed_files(folder):
        reason = file.problem or (
            "null_price" if any(r[5] is None for r in file.rows) else None
        )
        outcome = ("SKIPPED", reason, 0) if reason else ("LOADED", None, len(file.rows))
        expected.append((file.file_id, *outcome))
    assert_same_rows(result, expected)


def load_all_or_nothing(result, folder):
    expected = []
    for delivery_id, files in _group_by(
        _read_landed_files(folder), lambda f: f.delivery_id
    ).items():
        bad_file_ids = [file.file_id for file in files if file.problem]
        row_count = sum(len(file.rows) for file in files)
        outcome = (
            (bad_file_ids[0], "ABORTED", 0)
            if bad_file_ids
            else (None, "LOADED", row_count)
        )
        expected.append((delivery_id, len(files), len(bad_file_ids), *outcome))
    assert_same_rows(result, expected)


def load_new_files(result, folder):
    first_load_cutoff = datetime(2024, 3, 16, tzinfo=UTC)
    expected = [
        (
            file.file_id,
            1 if file.landed_at < first_load_cutoff else 2,
            status,
            rows_loaded,
        )
        for file, status, rows_loaded in _simulate_idempotent_load(folder)
    ]
    assert_same_rows(result, expected)


def stream_load_files(result, folder):
    expected = []
    for path, outcomes in _group_by(
        _simulate_idempotent_load(folder), lambda o: o[0].file_path
    ).items():
        counts = Counter(status for _, status, _ in outcomes)
        rows_loaded = sum(row_count for _, _, row_count in outcomes)
        expected.append(
            (
                path,
                counts["LOADED"],
                counts["ALREADY_LOADED"],
                counts["BAD"],
                rows_loaded,
            )
        )
    assert_same_rows(result, expected)


def gate_min_rows(result, folder):
    expected = []
    for delivery_id, files in _group_by(
        _read_landed_files(folder), lambda f: f.delivery_id
    ).items():
        row_counts = [file.footer.metadata.num_rows for file in files if file.footer]
        total = sum(row_counts)
        status = "PASSED" if total >= 400 else "TOO_FEW" if total else "EMPTY"
        expected.append(
            (delivery_id, len(row_counts), total, status if row_counts else "MISSING")
        )
    assert_same_rows(result, expected)


def gate_columns(result, folder):
    expected = []
    for file in _read_landed_files(folder):
        if file.footer:
            missing = ",".join(
                c for c in BOOKING_COLUMNS if c not in file.footer.schema_arrow.names
            )
            expected.append((file.file_id, "FAILED" if missing else "PASSED", missing))
        else:
            expected.append((file.file_id, "UNREADABLE", None))
    assert_same_rows(result, expected)


def schema_drift(result, folder):
    def get_type_family(data_type: str) -> str:
        return (
            "integer"
            if "int" in data_type
            else {"double": "float", "string": "string"}.get(data_type, "other")
        )

    timestamps_by_field = defaultdict(list)
    for file in _read_landed_files(folder):
        for field in file.footer.schema_arrow if file.footer else []:
            timestamps_by_field[field.name, get_type_family(str(field.type))].append(
                file.landed_at
            )
    expected = []
    for (name, actual_type), timestamps in timestamps_by_field.items():
        if name.lower() not in BOOKING_COLUMNS:
            drift = "extra"
        elif actual_type != get_type_family(schemas.BOOKINGS[name.lower()]):
            drift = "type"
        else:
            drift = "none" if name in BOOKING_COLUMNS else "case"
        expected.append(
            (
                name,
                actual_type,
                drift,
                len(timestamps),
                min(timestamps),
                max(timestamps),
            )
        )
    assert_same_rows(result, expected)


def migrate_deliveries(result, folder):
    expected = []
    for delivery_id, files in _group_by(
        _read_landed_files(folder), lambda file: file.delivery_id
    ).items():
        files = {(file.file_path, file.content): file for file in files}.values()
        n_source = sum(file.footer.metadata.num_rows for file in files if file.footer)
        routed_rows = [
            (row[5], row[7])
            for file in files
            for row in file.rows
            if row[7] is not None
        ]
        n_errors = sum(price is None or status == 4 for price, status in routed_rows)
        n_clean = len(routed_rows) - n_errors
        gate_failures = {
            "volume": n_source < 400,
            "ratio": not n_source or 10 * n_clean < 9 * n_source,
            "errors": not n_source or 10 * n_errors > n_source,
        }
        failed = ",".join(gate for gate in gate_failures if gate_failures[gate])
        expected.append(
            (delivery_id, n_source, n_clean, n_errors, failed, 0 if failed else n_clean)
        )
    assert_same_rows(result, expected)


def _salvage_rows(file: LandedFile) -> tuple[str, list[list]]:
    if not file.footer:
        text = "" if file.content.startswith(b"PAR1") else file.content.decode()
        lines = [line.split("|") for line in text.split("\n") if line.count("|") == 7]
        return "text", [
            [None if value == "None" else value for value in line] for line in lines
        ]
    records = []
    for row_group in range(file.footer.num_row_groups):
        with suppress(pa.ArrowException, OSError):
            records += file.footer.read_row_group(row_group).to_pylist()
    records = [
        {name.lower(): value for name, value in record.items()} for record in records
    ]
    error_type = "damaged" if file.problem == "unreadable" else file.problem
    return error_type, [
        [record.get(name) for name in BOOKING_COLUMNS] for record in records
    ]


def salvage_bad_files(result, folder):
    expected = []
    for file in _read_landed_files(folder):
        error_type, rows = _salvage_rows(file) if file.problem else (None, [])
        for row in rows:
            row[5] = row[5].replace(",", ".") if isinstance(row[5], str) else row[5]
            with suppress(ArithmeticError):
                expected.append(
                    (file.file_id, error_type, *map(_cast_value, row, BOOKING_COLUMNS))
                )
    assert_same_rows(result, expected)


def load_result(result, folder):
    rows_loaded = Counter()
    for layer, table, _, status, reason, row_count in to_sorted_tuples(result):
        assert (status, reason) == ("LOADED", None)
        rows_loaded[layer, table] += row_count
    sizes = _rows(folder, "FROM layer_sizes WHERE layer <> 'analytics'")
    assert dict(rows_loaded) == {
        (layer, table): row_count for layer, table, row_count in sizes
    }


def build_star_schema(result, folder):
    def dedup_sql(table: str, key: str, sort_columns: str) -> str:
        order_by = ", ".join(f"{name} DESC NULLS LAST" for name in sort_columns.split())
        return f"(SELECT DISTINCT ON ({key}) * FROM {table} ORDER BY {key}, {order_by})"

    def member_type_sql(key: str, attribute: str) -> str:
        return f"if({key} IS NULL, 'unknown', if({attribute} IS NULL, 'inferred', 'known'))"

    facts_sql = f"""SELECT booking_id, price, currency,
            customer_id, {member_type_sql("customer_id", "email")}, email,
            hotel_id, {member_type_sql("hotel_id", "city")}, city
        FROM staging_bookings
        LEFT JOIN {dedup_sql("staging_customers", "customer_id", "name email")} USING (customer_id)
        LEFT JOIN {dedup_sql("staging_hotels", "hotel_id", "name city")} USING (hotel_id)"""
    assert_same_rows(
        result.drop_columns(["customer_key", "hotel_key"]), _rows(folder, facts_sql)
    )
    for dimension in ("customer", "hotel"):
        key_pairs = set(
            to_sorted_tuples(result.select([f"{dimension}_key", f"{dimension}_id"]))
        )
        assert (
            len(key_pairs)
            == len(dict(key_pairs))
            == len({natural_key for _, natural_key in key_pairs})
        )
        assert all(
            key == 0 if natural_key is None else key > 0
            for key, natural_key in key_pairs
        )


def _is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def approx_distinct_profile(result, folder):
    assert sorted(result["column_name"].to_pylist()) == sorted(BOOKING_COLUMNS)
    for row in result.to_pylist():
        for side, table in (("source", "bookings"), ("target", "bookings_mirror")):
            column = row["column_name"]
            [(non_null_count, distinct_count)] = _rows(
                folder, f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
            )
            assert row[f"{side}_values"] == non_null_count
            assert _is_close_count(row[f"{side}_distinct"], distinct_count)


def approx_price_quantiles(result, folder):
    sql = """SELECT if(edition = 'source', 'source', 'target'), currency, list(price)
        FROM booking_editions WHERE edition <> 'merged' AND isfinite(price) GROUP BY ALL"""
    groups = {
        (side, currency): np.array(prices)
        for side, currency, prices in _rows(folder, sql)
    }
    estimates = _group_by(to_sorted_tuples(result), lambda row: row[:2])
    assert estimates.keys() == groups.keys()
    for group, prices in groups.items():
        percentiles, counts, values = zip(*sorted(row[2:] for row in estimates[group]))
        assert percentiles == (1, 25, 50, 75, 99) and set(counts) == {len(prices)}
        assert list(values) == sorted(values) and set(values) <= set(prices)
        for percentile, value in zip(percentiles, values):
            assert (
                np.mean(prices < value) - 0.005
                <= percentile / 100
                <= np.mean(prices <= value) + 0.005
            )


def approx_guest_counts(result, folder):
    sql = """SELECT ['both', 'city', 'month', 'total'][grouping(hotel_city, in_month) + 1],
            hotel_city, in_month, count(*), count(DISTINCT customer_id)
        FROM wide WHERE status_label = 'CONFIRMED' AND check_in IS NOT NULL
        GROUP BY CUBE (hotel_city, in_month) HAVING count(*) > 0"""
    exact_counts = {row[:4]: row[4] for row in _rows(folder, sql)}
    assert Counter(row[:4] for row in to_sorted_tuples(result)) == Counter(
        exact_counts.keys()
    )
    assert all(
        _is_close_count(row[4], exact_counts[row[:4]])
        for row in to_sorted_tuples(result)
    )


def sampled_error_rate(result, folder):
    sql = """SELECT 'hotels', count(*), count(*) FILTER (city IS NULL OR star_rating = 0)
        FROM hotels
        UNION ALL SELECT 'bookings', count(*), count(error_reason) FROM source_bookings
        UNION ALL SELECT 'customers', count(*),
            count(*) FILTER (email IS NULL OR signup_date IS NOT NULL AND signup_day IS NULL)
        FROM dated_customers"""
    for row, (table, total, rejected) in zip(
        to_sorted_tuples(result), _rows(folder, sql), strict=True
    ):
        sample_size, rate = min(total, 10_000), row[3]
        assert row[:3] == (table, total, sample_size)
        assert row[4] == (not total or rate > 0.1)
        if sample_size == total:
            assert rate == (rejected / total if total else None)
        else:
            true_rate = rejected / total
            assert (
                abs(rate - true_rate)
                <= 5 * math.sqrt(true_rate * (1 - true_rate) / sample_size)
                + 2 / sample_size
            )


def inject_defects(result, folder):
    assert_same_rows(result.select(BOOKING_COLUMNS), run_sql(folder, "FROM bookings"))
    rows = result.to_pylist()
    assert sum(row["status_hit"] for row in rows) == len(rows) // 25
    assert sum(row["price_hit"] for row in rows) == len(rows) // 50
    for row in rows:
        assert row["new_status"] == (4 if row["status_hit"] else row["booking_status"])
        assert repr(row["new_price"]) == repr(
            None if row["price_hit"] else row["price"]
        )


def rehearsal_subset(result, folder):
    sampled_ids = {row[1] for row in to_sorted_tuples(result) if row[0] == "customers"}
    customer_ids = [key for key, in _rows(folder, "SELECT customer_id FROM customers")]
    n_customers = len(set(customer_ids) - {None})
    assert None not in sampled_ids
    assert (
        abs(len(sampled_ids) - 0.05 * n_customers)
        <= 5 * math.sqrt(0.0475 * n_customers) + 1
    )
    bookings = _rows(folder, "SELECT customer_id, hotel_id, booking_id FROM bookings")
    bookings = [row for row in bookings if row[0] in sampled_ids]
    booked_hotel_ids = {row[1] for row in bookings} - {None}
    expected = [
        ("customers", key, None, None) for key in customer_ids if key in sampled_ids
    ]
    expected += [("bookings", *row) for row in bookings]
    hotels = _rows(folder, "SELECT hotel_id FROM hotels")
    expected += [
        ("hotels", None, key, None) for key, in hotels if key in booked_hotel_ids
    ]
    assert_same_rows(result, expected)


def forecast_arrivals(result, folder):
    days = [date(2022, 1, 1) + timedelta(t) for t in range(758)]
    angles = 2 * np.pi * np.arange(758) / 365.25
    weekdays = [[day.weekday() == weekday for weekday in range(7)] for day in days]
    design_matrix = np.column_stack(
        [weekdays, np.arange(758), np.sin(angles), np.cos(angles)]
    )
    sql = "SELECT hotel_city, check_in FROM wide WHERE status_label = 'CONFIRMED'"
    arrivals = Counter(_rows(folder, sql))
    expected = []
    for city in {city for city, _ in arrivals}:
        counts = [arrivals[city, day] for day in days]
        if any(counts[:730]):
            fitted = (
                design_matrix @ np.linalg.lstsq(design_matrix[:730], counts[:730])[0]
            )
            expected += [
                (city, days[t], max(float(fitted[t]), 0.0), counts[t])
                for t in range(730, 758)
            ]
    assert_same_rows(result, expected)


def impute_null_price(result, folder):
    eligible_sql = (
        f"{ELIGIBLE_STAYS_SQL} WHERE currency IN ('USD', 'EUR', 'GBP', 'JPY', 'AUD')"
    )
    expected_sql = f"""SELECT booking_id, hotel_id, in_day, nights, currency, price
        FROM {eligible_sql} AND (price IS NULL OR in_day >= '{CUTOFF_DATE}')"""
    assert_same_rows(
        result.drop_columns("estimated_price"), _rows(folder, expected_sql)
    )
    assert all(
        0 < estimate < math.inf for estimate in result["estimated_price"].to_pylist()
    )
    holdout = [
        row[3:] for row in to_sorted_tuples(result) if row[5] and 0 < row[5] < math.inf
    ]
    if len(holdout) >= 1000:
        medians_sql = f"""SELECT currency, median(price / nights)
            FROM {eligible_sql} AND price > 0 AND in_day < '{CUTOFF_DATE}' GROUP BY currency"""
        nightly_rates = dict(_rows(folder, medians_sql))
        baseline_errors = [
            abs(n * nightly_rates[currency] / price - 1)
            for n, currency, price, _ in holdout
        ]
        model_errors = [abs(estimate / price - 1) for _, _, price, estimate in holdout]
        assert np.median(model_errors) <= 0.5 * np.median(baseline_errors)


def area_under_roc(labels: np.ndarray, scores: np.ndarray) -> float:
    return (np.sign(scores[labels][:, None] - scores[~labels][None, :]).mean() + 1) / 2


def predict_cancellation(result, folder):
    expected_sql = f"""SELECT booking_id, hotel_id, in_day, nullif(booking_status, 3) = 2
        FROM {ELIGIBLE_STAYS_SQL} WHERE price IS NOT NULL AND in_day >= '{CUTOFF_DATE}'"""
    assert_same_rows(result.drop_columns("probability"), _rows(folder, expected_sql))
    assert all(
        0 <= probability <= 1 for probability in result["probability"].to_pylist()
    )
    labeled_rows = [row[3:] for row in to_sorted_tuples(result) if row[3] is not None]
    if len(labeled_rows) >= 2000:
        labels, scores = map(np.array, zip(*labeled_rows))
        assert area_under_roc(labels, scores) >= 0.65
        assert abs(scores.mean() - labels.mean()) <= 0.03


def segment_customers(result, folder):
    features_sql = f"""SELECT customer_id, count(*), avg(nights), max(max(in_day)) OVER () - max(in_day)
        FROM {ELIGIBLE_STAYS_SQL}
        WHERE booking_status = 1 AND price IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY customer_id"""
    assert_same_rows(result.drop_columns("segment"), _rows(folder, features_sql))
    segments = result["segment"].to_numpy()
    assert set(segments) <= set(range(5))
    features = np.column_stack(
        [np.log(result["stays"]), np.log(result["mean_nights"]), result["recency_days"]]
    )
    if len(np.unique(features, axis=0)) >= 100:
        assert set(segments) == set(range(5))
        features = features[:, np.ptp(features, axis=0) > 0]
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        centroids = np.array(
            [features[segments == segment].mean(axis=0) for segment in range(5)]
        )
        distances = ((features[:, None] - centroids[None]) ** 2).sum(axis=2)
        assert np.mean(distances.argmin(axis=1) == segments) >= 0.95
        assert (
            distances[np.arange(len(features)), segments].sum()
            <= 0.45 * (features**2).sum()
        )


def score_unusual_bookings(result, folder):
    ids = _rows(
        folder, "SELECT booking_id, customer_id, hotel_id FROM staging_bookings"
    )
    assert_same_rows(result.select(BOOKING_COLUMNS[:3]), ids)
    assert all(0 <= score < math.inf for score in result["score"].to_pylist())


def suggest_quality_rules(result, folder):
    sql = "SELECT table_name, table_rows FROM layer_sizes WHERE layer = 'raw' AND table_rows > 0"
    rows = result.to_pylist()
    assert {(row["table_name"], row["source_rows"]) for row in rows} == set(
        _rows(folder, sql)
    )
    for row in rows:
        assert (row["reject_when"] is None) != (row["threshold"] is None)
        assert (row["violating_rows"] or 0) <= 0.1 * row["source_rows"]
