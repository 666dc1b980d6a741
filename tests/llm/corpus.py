"""Small test corpora. All text, addresses and numbers are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq

from tests.support import data_folder, make_dataframe

DOCUMENTS_SCHEMA = {"doc_id": "bigint", "text": "string"}
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "id version row start kept bucket spans count label terms fingerprint n_tokens".split()


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sé", "va", "dor", "ni", "pe"]

    def generate_word() -> str:
        return "".join(
            syllables[int(digit)] for digit in str(int(3000 ** rng.random()))
        )

    return " ".join(
        generate_word() + "." * (i % 9 == 8 or i == n_words - 1) for i in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    """Apply random character insertions, deletions and substitutions to the text."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (None, None),
    (None, generate_text(1)),
    (None, generate_text(2)),
    (4, generate_text(3)),
    (4, generate_text(3)),
    (4, generate_text(4)),
    (-5, "one"),
    (2**63 - 1, "Two WORDS"),
    (6, "x\x00y z  😀😀 漢字。かな！ İß it's <|endoftext|> a@b.example 10.0.0.1\n\n"),
    (7, "a" * 150_000),
    (8, "7" * 60_000),
    (9, "spam and eggs. " * 4_000),
    (10, generate_text(5, 30_000)),
    (11, generate_text(1)),
]


def documents(spark, rows):
    """Build a DataFrame of ``(doc_id, text)`` rows, with extra columns to test name collisions."""
    extra_columns = (f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return (
        make_dataframe(spark, DOCUMENTS_SCHEMA, rows)
        .selectExpr("*", *extra_columns)
        .coalesce(2)
    )


def given(table: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    """Read the selected columns of a sample table as row tuples."""
    arrow_table = pq.read_table(
        f"{data_folder(scale)}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or a list of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))
