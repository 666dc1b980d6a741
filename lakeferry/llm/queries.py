"""Queries that run the corpus operators with default settings on a data folder's full tables."""

from pyspark.sql import DataFrame, SparkSession

from lakeferry.functions.sql import literal, alias_exprs
from lakeferry.llm.decontamination import find_contamination
from lakeferry.llm.main_text import extract_main_text
from lakeferry.llm.packing import pack_sequences
from lakeferry.llm.pii import find_personal_data
from lakeferry.llm.pii_formats import PII_KINDS
from lakeferry.llm.quality import evaluate_quality
from lakeferry.llm.sentence_dedup import remove_repeated_sentences
from lakeferry.llm.simhash import find_near_duplicate_groups
from lakeferry.llm.suffix_dedup import remove_repeated_bytes
from lakeferry.llm.tables import read_corpus_table, read_trusted_document_ids
from lakeferry.llm.token_counts import count_tokens, resolve_tokenizer_path
from lakeferry.llm.toxicity import score_toxicity

TOKEN_LIMIT = 512

_IS_HOLDOUT = "crc32(CAST(string(doc_id) AS binary)) % 5 = 0"
_REMOVED_LENGTH_EXPR = (
    "aggregate(removed, 0L, (total, run) -> total + run.stop - run.start)"
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over 512 tokens."""
    counts = count_tokens(_read_documents(spark, data_dir), resolve_tokenizer_path())
    return counts.select("*", *alias_exprs(over_limit=f"n_tokens > {TOKEN_LIMIT}"))


def sentence_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without duplicate sentence spans, and the amount removed."""
    deduplicated = remove_repeated_sentences(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        *alias_exprs(
            n_removed=_REMOVED_LENGTH_EXPR, n_spans="bigint(size(removed))", text="kept"
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels for evaluation."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT ({_IS_HOLDOUT})"
    )
    scored = score_toxicity(_read_documents(spark, data_dir), train_labels)
    return scored.select(
        "doc_id",
        *alias_exprs(
            held_out=_IS_HOLDOUT, score="score", predicted="int(score >= 0.5)"
        ),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's tokens to positions in training sequences of 512 to 8,192 tokens."""
    return pack_sequences(
        count_tokens(_read_documents(spark, data_dir), resolve_tokenizer_path())
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII as ``kind:start:end``; counts and digest use format matches only."""
    kind_order = f"array({', '.join(map(literal, PII_KINDS))}, s.kind)"

    def serialize_spans(spans: str) -> str:
        entry = f"struct(array_position({kind_order}, s.kind) AS rank, s.kind, s.start, s.stop)"
        sorted_spans = f"sort_array(transform({spans}, s -> {entry}))"
        return f"concat_ws(',', transform({sorted_spans}, e -> concat_ws(':', e.kind, e.start, e.stop)))"

    pii = find_personal_data(_read_documents(spark, data_dir))
    pii = pii.select("*", *alias_exprs(base="filter(spans, s -> s.by_format)"))
    counts = {
        f"n_{kind}": f"bigint(size(filter(base, s -> s.kind = '{kind}')))"
        for kind in PII_KINDS
    }
    span_exprs = {
        "base_sha256": f"sha2({serialize_spans('base')}, 256)",
        "spans": serialize_spans("spans"),
    }
    return pii.select("doc_id", *alias_exprs(**counts, **span_exprs))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it resembles the trusted documents."""
    evaluated = evaluate_quality(
        _read_documents(spark, data_dir), read_trusted_document_ids(spark, data_dir)
    )
    return evaluated.select(*evaluated.drop("log_ratio").columns, "log_ratio")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items that share a passage with each document, by exact or fuzzy match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        *alias_exprs(
            contaminated="size(leaks) > 0",
            n_items="bigint(size(leaks))",
            min_edits="array_min(leaks.edits)",
            items="concat_ws(',', CAST(leaks.item_id AS array<string>))",
        ),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its component's lowest id (Hamming distance <= 2)."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    hex_fingerprint = alias_exprs(fingerprint="lower(lpad(hex(fingerprint), 16, '0'))")
    return groups.select("doc_id", *hex_fingerprint, "component_id")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's duplicate substrings of 200+ bytes and hash the remaining text."""
    return remove_repeated_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        *alias_exprs(
            n_bytes=f"length(kept) + {_REMOVED_LENGTH_EXPR}",
            n_removed=_REMOVED_LENGTH_EXPR,
            n_spans="bigint(size(removed))",
            kept_sha256="sha2(kept, 256)",
        ),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.select("*", *alias_exprs(n_chars="bigint(length(text))"))
