"""Test PII detection by format and by context. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re
import time

from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from lakeferry.llm.pii import find_personal_data, redact_personal_data
from lakeferry.llm.pii_formats import find_candidate_spans, find_format_spans
from lakeferry.llm.queries import personal_data
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    given,
    generate_text,
)
from tests.support import data_folder, make_dataframe

FRAGMENTS = [
    *"@.-+_ ()a1é",
    "255",
    "256",
    "007",
    "1.2.3",
    "a@b.c",
    "4111 1111 1111 1111",
]


def reference_pii_spans(text):
    def is_valid_card_number(digits):
        luhn_products = (int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits)))
        return (
            16 <= len(digits) <= 19
            and sum(p // 10 + p % 10 for p in luhn_products) % 10 == 0
        )

    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    validators = {
        "email": bool,
        "ip": lambda value: max(map(int, value.split("."))) <= 255,
        "card": lambda value: is_valid_card_number(re.sub(r"\D", "", value)),
        "phone": lambda value: 8 <= len(re.sub(r"\D", "", value)) <= 15,
    }
    matches = (
        (kind, m)
        for kind, pattern in patterns.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if validators[kind](match[0])
    ]


@settings(max_examples=1000, deadline=None, database=None)
@for_all(st.lists(st.sampled_from(FRAGMENTS), min_size=4).map("".join))
def test_format_spans_match_reference_regexes(text):
    assert list(find_format_spans(text)) == reference_pii_spans(text)


def test_scans_adversarial_input_in_linear_time():
    start_time = time.process_time()
    for fragment in (
        "a",
        "1",
        "1 ",
        "1.",
        "a-",
        "+1(",
        "a@",
        "1 1a",
        "(1",
        "1/",
        "a (at) ",
    ):
        text = fragment * 100_000 + "x@"
        list(find_format_spans(text)), list(find_candidate_spans(text))
    assert time.process_time() - start_time < 20


def test_patterns_bootstrapped_from_seeds_detect_unseen_identifiers(cluster_like):
    lines = [f"Ring me on +44 20 7946 0{n:03}" for n in range(10)]
    lines += [f"Ring me on 0161 496 0{n:03}" for n in range(6)]
    lines += [f"Hotline: 0161-496-0{n:03}" for n in range(6)]
    lines += ["Hotline: 555 0199 42", "Order 778899 left", "Built in 2019"]
    lines += [f"Member no. AB{n:05}" for n in range(5)]
    lines += [f"see the +1 202 555 01{n:02}" for n in range(5)] + [
        "and the 123456" + " the" * 400
    ]
    rows = [
        (n, f"{generate_text(n)} {line} {generate_text(-n)}")
        for n, line in enumerate(lines)
    ]
    seed_rows = [("member", f"ab{n:05}") for n in range(3)] + [(None, "x")]
    seeds_df = make_dataframe(
        cluster_like, {"kind": "string", "value": "string"}, seed_rows
    )
    pii_df = find_personal_data(documents(cluster_like, rows), seeds_df)
    spans = (
        pii_df.selectExpr("doc_id", "inline(spans)").filter("NOT by_format").collect()
    )
    assert {(s.kind, rows[s.doc_id][1][s.start : s.stop]) for s in spans} == {
        *(("phone", f"0161{sep}496{sep}0{n:03}") for n in range(6) for sep in " -"),
        ("phone", "555 0199 42"),
        *(("member", f"AB{n:05}") for n in range(5)),
    }


def test_learns_secret_contexts_from_random_tokens(spark):
    tokens = [random.Random(n).randbytes(20).hex() for n in range(9)]
    rows = [
        (n, f"password={token}") for n, token in enumerate([*tokens[1:], "hunter22"])
    ]
    redacted_df = redact_personal_data(
        documents(spark, [*rows, (20, f"checksum {tokens[0]}")])
    )
    expected = [("password=[SECRET]",)] * 9 + [(f"checksum {tokens[0]}",)]
    assert to_multiset(redacted_df.select("text")) == to_multiset(expected)


def test_redacts_only_detected_spans(cluster_like):
    rows = [*EDGE_CASE_ROWS, (20, "é +1 10.20.30.40, jo@mail.example!")]
    docs_df = documents(cluster_like, rows).selectExpr("*", "-1L AS n_chars")
    expected_texts = {
        6: dict(rows)[6].replace("a@b.example 10.0.0.1", "[EMAIL] [IP]"),
        20: "é [PHONE], [EMAIL]!",
    }
    expected = [
        (
            (row[0], expected_texts[row[0]], *row[2:-1], len(expected_texts[row[0]]))
            if row[0] in expected_texts
            else row
        )
        for row in docs_df.collect()
    ]
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes and to_multiset(
        redacted_df
    ) == to_multiset(expected)


def test_query_includes_all_format_spans(spark):
    results_by_id = {
        row.doc_id: row for row in personal_data(spark, data_folder("sf0.01")).collect()
    }
    for doc_id, text in given("documents", "doc_id", "text"):
        spans, row = [
            ":".join(map(str, span)) for span in reference_pii_spans(text)
        ], results_by_id.pop(doc_id)
        counts = [
            sum(s.startswith(k) for s in spans)
            for k in ("email", "ip", "card", "phone")
        ]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert [span for span in row.spans.split(",") if span in spans] == spans
    assert not results_by_id
