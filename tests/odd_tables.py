"""Generate small input tables with many nulls, duplicates, ties, hot keys and boundary values.

All names, addresses and corrupt files are synthetic test data.
"""

import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lakeferry.plans.orders import ORDER_TABLES
from lakeferry.sources import schemas
from tests.support import make_arrow_table, parquet_bytes, write_file

SCHEMAS = {**schemas.TABLES, **{spec.name: spec.columns for spec in ORDER_TABLES}}
BASE_TIMESTAMP = datetime(2024, 3, 1, tzinfo=UTC)

INVALID_DATES = [
    *(
        None,
        "",
        "20230230",
        "21000229",
        "00000101",
        "20230101\n",
        " 20230101 ",
        "2023011",
    ),
    *(
        "2023/01/31",
        "2023-02-30",
        "31-01-2023",
        "2023/01-31",
        "２０２３０１０１",
        "+2023011",
    ),
]
BOUNDARY_DATES = ["00010101", "15821010", "19000101", "20240229", "99991231"]


def make_corrupt_parquet(table: pa.Table) -> bytes:
    """Return Parquet bytes with a valid footer and first row group but a corrupt second row group."""
    content = bytearray(
        parquet_bytes(table, row_group_size=max(table.num_rows // 2, 1))
    )
    last_chunk = (
        pq.read_metadata(pa.BufferReader(bytes(content)))
        .row_group(1)
        .column(table.num_columns - 1)
    )
    offset = last_chunk.dictionary_page_offset or last_chunk.data_page_offset
    content[offset : offset + 12] = b"\xff" * 12
    return bytes(content)


class EdgeCaseRowGenerator:
    """Generate random rows from small value pools to force duplicates, ties and key collisions."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def mostly(self, default, *edge_cases):
        return (
            self.random.choice(edge_cases) if self.random.random() < 0.15 else default
        )

    def key(self, max_key: int):
        skewed_key = (
            1 if self.random.random() < 1 / 3 else self.random.randint(1, max_key)
        )
        return self.mostly(skewed_key, None, -5, 2**62, 2**62 + 1)

    def instant(self, days: int) -> datetime:
        aligned_timestamp = BASE_TIMESTAMP + timedelta(
            hours=6 * self.random.randrange(4 * days)
        )
        return aligned_timestamp + timedelta(
            microseconds=self.mostly(0, -1, 1, 1_500_000)
        )

    def hotel(self) -> tuple:
        choice = self.random.choice
        name = choice(["Sol", "Sal", "Salt", "Mar Sol"]) + choice(
            [" Inn", " inn", "Inn"]
        )
        return (
            self.mostly(self.random.randint(1, 30), None, 2**62, 2**62 + 1),
            self.mostly(name, None, "", "é😀", "e"),
            self.mostly(
                choice(["Aville", "Aville", "Btown"]), None, "", " aville ", "ÅBY"
            ),
            self.mostly(
                self.random.randint(1, 4), None, 2**31 - 1, 2**31, -(2**31) - 1
            ),
            self.mostly(self.random.randint(1, 5), None, 0, 0, 6, -1),
        )

    def customer(self) -> tuple:
        name = f"Guest {self.random.randrange(150)}"
        email = f"g{self.random.randrange(400)}@example.com"
        signup_date = date(2022, 11, 1) + timedelta(30 * self.random.randrange(5))
        return (
            self.mostly(self.random.randint(1, 120), None, -5, 2**62),
            self.mostly(name, None, " ", " GUEST 1 ", "Émile", "éMILE"),
            self.mostly(email, None, "", "x@desk.INVALID", " G1@example.com"),
            self.mostly(
                signup_date.strftime("%Y%m%d"), *INVALID_DATES, *BOUNDARY_DATES
            ),
        )

    def booking(self, booking_id=None) -> tuple:
        base_date = self.random.choice(
            [date(2022, 12, 20), date(2023, 1, 25), date(2023, 12, 22)]
        )
        check_in = base_date + timedelta(self.random.randrange(20))
        check_out = check_in + timedelta(
            self.mostly(self.random.randint(1, 5), 0, -2, 365, 366)
        )
        price = round(self.random.uniform(80, 120), 2)
        return (
            booking_id or self.mostly(self.random.randint(1, 900), None, 7),
            self.key(130),
            self.key(33),
            self.mostly(check_in.strftime("%Y%m%d"), *INVALID_DATES, *BOUNDARY_DATES),
            self.mostly(check_out.strftime("%Y%m%d"), None, "20230230", "99991231"),
            self.mostly(price, None, None, None, 0.0, -10.5, price * 100, price / 100),
            self.mostly(
                self.random.choice(["USD", "EUR", "EUR", "JPY"]),
                None,
                "",
                " eur ",
                "usd",
                "XTS",
            ),
            self.mostly(self.random.choice([1, 1, 1, 2, 3]), None, 4, 4, 0, 9),
        )

    def change(self, change_id: int) -> tuple:
        changed_at = self.instant(5)
        lag = timedelta(hours=self.mostly(1, -3, 0, 18, 24, 25, 100))
        change_type = self.mostly(
            self.random.choice(["insert", "update"]), "delete", "delete", "DELETE"
        )
        booking = self.booking(self.mostly(self.random.randint(1, 70), 7))
        parent_id = self.mostly(None, *range(1, 90))
        return (
            change_id,
            change_type,
            changed_at,
            changed_at + lag,
            *booking,
            parent_id,
        )

    def file_content(self) -> bytes:
        table = make_arrow_table(
            schemas.BOOKINGS, [self.booking() for _ in range(self.mostly(4, 400))]
        )
        prices = [
            None if price is None else f"{price:.2f}"
            for price in table["price"].to_pylist()
        ]
        variants = [
            table,
            table.rename_columns([name.upper() for name in table.column_names]),
            table.select(table.column_names[::-1]).append_column(
                "note", pa.array([True] * len(table))
            ),
            table.drop_columns(["price", "hotel_id"]),
            table.set_column(
                7, "booking_status", table["booking_status"].cast(pa.int16())
            ),
            table.set_column(5, "price", pa.array(prices, pa.string())),
            table.set_column(5, "Price", pa.array(["12,50", *prices[1:]])),
            table.slice(0, 0),
        ]
        corrupt_files = [
            b"",
            b"not a data file",
            parquet_bytes(table)[:-20],
            make_corrupt_parquet(table),
        ]
        return self.random.choice(
            [*map(parquet_bytes, variants + variants[:3]), *corrupt_files]
        )

    def landing(self, file_id: int, contents: list[bytes]) -> tuple:
        choice = self.random.choice
        return (
            file_id,
            choice(range(30)),
            f"in/{choice('aAb')}",
            self.instant(30),
            choice(contents),
        )

    def mirrored(self, booking: tuple) -> tuple:
        """Simulate a faulty load of a booking; check-ins from December 2023 on are unaffected."""
        if (booking[3] or "") >= "202312":
            return booking
        null_price_row = (*booking[:5], None, *booking[6:])
        wrong_customer_row = (booking[0], 3, *booking[2:])
        return self.mostly(
            booking, null_price_row, wrong_customer_row, (*booking[:6], "", 1)
        )

    def run_count(self, count_id: int) -> tuple:
        choice = self.random.choice
        run = (
            choice(range(60)),
            self.mostly(1, 2),
            self.instant(8),
            choice(["hotels", "Hotels"]),
        )
        source_count = self.mostly(100, None, 0, 49, 50, 150, 151, -100)
        staging_count = self.mostly(choice([90, 95, 100]), None, 0, 89, 101)
        return (
            count_id,
            *run,
            source_count,
            staging_count,
            self.mostly(choice([0, 10]), None, 11),
        )

    def run_step(self, attempt_id: int) -> tuple:
        choice = self.random.choice
        start = self.instant(2)
        step = (choice(range(55, 70)), choice(["load", "Load"]), self.mostly(1, 2))
        end = start + timedelta(seconds=choice([1, 2.5, 60, 61]))
        end = self.mostly(end, None, start, start - timedelta(1))
        return (
            attempt_id,
            *step,
            start,
            end,
            self.mostly("success", None, "failed", "FAILED"),
        )

    def rate(self, rate_id: int) -> tuple:
        rate_date = date(2022, 12, 24) + timedelta(self.random.randrange(50))
        rate = self.mostly(1 + rate_id / 100, None, 0.0, -1.0, math.nan, math.inf)
        return (rate_id, rate_date, self.random.choice(["EUR", "JPY", "eur"]), rate)

    def order(self, order_key: int) -> tuple:
        status = self.mostly(self.random.choice("OFP"), None, "p")
        return (
            order_key,
            1,
            status,
            self.mostly(9.5, None),
            datetime(1995, 1, 1),
            "LOW",
        )

    def line_item(self, order_key: int) -> tuple:
        price = self.mostly(9.5, None)
        tax = self.mostly(0.1, 0.0, None)
        return_flag = self.mostly(self.random.choice("ANR"), None)
        return (
            order_key,
            1,
            1,
            1,
            1.0,
            price,
            0.0,
            tax,
            return_flag,
            "O",
            datetime(1995, 1, 1),
        )

    def repeated(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 6)
        return self.random.sample(rows, len(rows))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    generator = EdgeCaseRowGenerator(seed)
    hot_hotel = (1, "Hub", "Aville", 1, 4)
    hot_customer = (1, "Agency", "a@example.com", "20220101")
    bookings = generator.repeated([generator.booking() for _ in range(700)])
    bookings.append((1000, 2, 2, "20230105", "20230106", math.nan, "GBP", 1))
    bookings.append((1001, 2, 2, "20230105", "20230106", math.inf, "GBP", 1))
    mirror = [
        generator.mirrored(row)
        for row in bookings
        if not (row[3] or "").startswith("202302")
    ]
    mirror += [
        (5000, 1, hotel, "20230601", "20230602", 1.0, "USD", 1) for hotel in range(10)
    ]
    base_hotels = [generator.hotel() for _ in range(30)]
    snapshots = [
        (*generator.mostly(hotel, generator.hotel(), (*hotel[:4], 2)), snapshot_date)
        for snapshot_date in (
            date(2022, 12, 25),
            date(2023, 1, 30),
            date(2023, 7, 1),
            date(2024, 1, 2),
        )
        for hotel in base_hotels
    ]
    contents = [generator.file_content() for _ in range(45)]
    return {
        "hotels": [
            hot_hotel,
            *generator.repeated([generator.hotel() for _ in range(42)]),
        ],
        "customers": [
            hot_customer,
            *generator.repeated([generator.customer() for _ in range(160)]),
        ],
        "bookings": bookings,
        "bookings_mirror": mirror,
        "booking_changes": generator.repeated(
            [generator.change(change_id) for change_id in range(300)]
        ),
        "hotel_snapshots": generator.repeated(snapshots),
        "booking_files": [
            generator.landing(file_id, contents) for file_id in range(90)
        ],
        "run_counts": [generator.run_count(count_id) for count_id in range(200)],
        "run_steps": generator.repeated(
            [generator.run_step(attempt_id) for attempt_id in range(150)]
        ),
        "countries": [
            (1, "AAA", "Aland"),
            (2, None, "Beland"),
            (2**31, "BIG", "Bigland"),
        ],
        "fx_rates": [generator.rate(rate_id) for rate_id in range(90)],
        "orders": [generator.order(key) for key in range(120)],
        "lineitem": [generator.line_item(i // 2) for i in range(200)],
    }


def write_tables(folder: Path, tables: dict[str, list[tuple]], files: int = 1) -> str:
    for name, rows in tables.items():
        for part in range(files):
            table = make_arrow_table(SCHEMAS[name], rows[part::files])
            write_file(folder / f"{name}.parquet" / f"part-{part}.parquet", table)
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    return write_tables(folder, generate_edge_case_tables(seed), files=3)


def write_empty_tables(folder: Path) -> str:
    return write_tables(folder, dict.fromkeys(SCHEMAS, []))
