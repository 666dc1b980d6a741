"""Detect personal data (PII) by format matching and by bootstrapping context patterns.

Emails, IP addresses, card numbers and phone numbers in a standard format are the seeds. A pattern
is a cue word at a fixed distance from an identifier of a given shape, such as "call _ _ <number>".
Patterns and identifiers form a corpus-wide bipartite graph that is scored iteratively, as in
Snowball (Agichtein and Gravano, 2000): a pattern is trusted if its identifiers are mostly known to
be of one kind, and its remaining identifiers then serve as evidence for further patterns.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from lakeferry.functions.sql import literal, alias_exprs
from lakeferry.llm.batches import slice_batches, tokenize_words
from lakeferry.llm.documents import KEY_COLUMNS, add_document_keys, replace_text
from lakeferry.llm.pii_formats import (
    PREFILTER_PATTERN,
    find_candidate_spans,
    find_format_spans,
    looks_like_secret,
    classify_identifier,
)
from lakeferry.llm.steps import materialize, materialize_with_metrics, working_space
from lakeferry.operators.skew import spread_join

_CONTEXT_CHARS = 80
_WORD_PATTERN = re.compile(r"[^\W_]+")
_MENTION_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "stop": pa.int32(),
        "value": pa.string(),
        "format": pa.string(),
        "generated": pa.bool_(),
        "contexts": pa.list_(pa.struct({"cue": pa.string(), "pattern": pa.string()})),
    }
)
_MENTIONS_SCHEMA = (
    "id bigint, version bigint, mentions array<struct<start: int, stop: int, value: string, "
    "format: string, generated: boolean, contexts: array<struct<cue: string, pattern: string>>>>"
)
# Normalize case, separators and parentheses so that variants of an identifier share a hash.
_INSTANCE_HASH_EXPR = "xxhash64(translate(lower(value), ' +()-', ''))"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting patterns during bootstrapping.

    Attributes:
        min_support: Minimum number of distinct known identifiers a pattern must match.
        min_confidence: Minimum fraction of a pattern's evidence that must support its kind.
        unknown_weight: Weight of an unclassified identifier as evidence against a pattern.
        min_cue_share: Minimum fraction of a cue word's corpus occurrences that must match the
            pattern. Filters out stop words like "the", which can precede anything.
        max_turns: Maximum iterations, and so hops from a seed. Each one adds semantic drift.
    """

    min_support: int = 3
    min_confidence: float = 0.7
    unknown_weight: float = 0.1
    min_cue_share: float = 0.02
    max_turns: int = 3


def _extract_contexts(text: str, start: int, stop: int) -> list[tuple[str, str]]:
    """Return (cue, pattern) pairs for the three words before a span and the word after it."""
    shape = f"<{classify_identifier(text[start:stop])}>"
    words_before = _WORD_PATTERN.findall(
        text[max(start - _CONTEXT_CHARS, 0) : start].lower()
    )[:-4:-1]
    words_after = _WORD_PATTERN.findall(text[stop : stop + _CONTEXT_CHARS].lower())[:1]
    contexts = [
        (word, f"{word} {'_ ' * gap}{shape}") for gap, word in enumerate(words_before)
    ]
    contexts += [(word, f"{shape} {word}") for word in words_after]
    return [context for context in contexts if context[0].isalpha()]


def _extract_mentions(text: str) -> Iterator[tuple]:
    spans = list(find_format_spans(text))
    matched_mask = bytearray(len(text))
    for _, start, stop in spans:
        matched_mask[start:stop] = b"\1" * (stop - start)
    spans += [
        (None, *span)
        for span in find_candidate_spans(text)
        if matched_mask.find(1, *span) < 0
    ]
    for kind, start, stop in spans:
        value = text[start:stop]
        yield start, stop, value, kind, looks_like_secret(value), _extract_contexts(
            text, start, stop
        )


def _find_mentions(batches: Iterator) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        mentions = [list(_extract_mentions(text)) for text in batch["text"].to_pylist()]
        yield batch.select(KEY_COLUMNS).append_column(
            "mentions", pa.array(mentions, pa.list_(_MENTION_TYPE))
        )


def _count_words(batches: Iterator) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        yield pa.record_batch(
            tokenize_words(batch["text"])[1].value_counts().flatten(), ["cue", "uses"]
        )


def _build_pattern_graph(
    keyed_df: DataFrame, mentions_df: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the distinct pattern-instance edges of sufficiently frequent and specific patterns."""
    contexts_df = mentions_df.selectExpr("instance", "inline(contexts)")
    edges_df = materialize(
        contexts_df.groupBy("cue", "pattern", "instance").count(), "edges"
    )
    patterns_df = edges_df.groupBy("cue", "pattern").agg(
        *alias_exprs(degree="count(*)", fits="sum(count)")
    )
    partial_counts_df = keyed_df.select("text").mapInArrow(
        _count_words, "cue string, uses bigint"
    )
    word_counts_df = partial_counts_df.groupBy("cue").agg(
        *alias_exprs(uses="sum(uses)")
    )
    candidates_df = patterns_df.filter(f"degree >= {config.min_support}").join(
        word_counts_df, "cue"
    )
    candidates_df = candidates_df.filter(
        f"fits >= {config.min_cue_share} * uses"
    ).select("pattern", "degree")
    candidates_df = materialize(candidates_df, "patterns")
    return materialize(
        spread_join(edges_df.select("pattern", "instance"), candidates_df, ["pattern"]),
        "graph",
    )


def _select_most_likely_kind(scored_df: DataFrame) -> DataFrame:
    """Select the highest-confidence kind per instance. Ties go to the kind that sorts last."""
    best_df = scored_df.groupBy("instance").agg(
        *alias_exprs(best="max(struct(confidence, kind))")
    )
    return best_df.select("instance", "best.kind", "best.confidence")


def _select_trusted_patterns(
    graph_df: DataFrame, known_df: DataFrame, config: BootstrapConfig
) -> DataFrame:
    votes = spread_join(graph_df, known_df, ["instance"]).groupBy(
        "pattern", "degree", "kind"
    )
    votes = votes.agg(
        *alias_exprs(
            support="count(*)", weight="sum(CAST(confidence AS decimal(7, 6)))"
        )
    )
    # Each window partition has one row per kind. Smoothing by 0.5 avoids overconfidence at low support.
    known_count_expr = "sum(support) OVER (PARTITION BY pattern)"
    evidence_expr = f"{known_count_expr} + {config.unknown_weight} * (degree - {known_count_expr}) + 0.5"
    scored_df = votes.withColumn(
        "confidence", expr(f"double(weight) / ({evidence_expr})")
    )
    meets_thresholds = (
        f"support >= {config.min_support} AND confidence >= {config.min_confidence}"
    )
    return materialize(
        scored_df.filter(meets_thresholds).select("pattern", "kind", "confidence"),
        "trusted",
    )


def _bootstrap(
    graph_df: DataFrame, seeds_df: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Iteratively extract matches of trusted patterns as ``instance``, ``kind`` and ``confidence``."""
    extracted_df = seeds_df.limit(0)
    previous_count = 0
    for _ in range(config.max_turns):
        trusted_df = _select_trusted_patterns(
            graph_df,
            _select_most_likely_kind(seeds_df.unionByName(extracted_df)),
            config,
        )
        matched_df = _select_most_likely_kind(
            spread_join(graph_df, trusted_df, ["pattern"])
        )
        extracted_df, metrics = materialize_with_metrics(
            matched_df, "extracted", size="count(*)"
        )
        if metrics["size"] == previous_count:
            break
        previous_count = metrics["size"]
    return extracted_df


def _detect_pii_spans(
    keyed_df: DataFrame, seeds_df: DataFrame | None, config: BootstrapConfig
) -> DataFrame:
    """Return the keys and sorted ``spans`` of the documents that contain PII."""
    with working_space(keyed_df.sparkSession) as keep_result:
        texts_df = keyed_df.filter(f"text RLIKE {literal(PREFILTER_PATTERN)}").select(
            *KEY_COLUMNS, "text"
        )
        mentions_df = texts_df.mapInArrow(_find_mentions, _MENTIONS_SCHEMA).selectExpr(
            *KEY_COLUMNS, "inline(mentions)"
        )
        mentions_df = mentions_df.withColumn(
            "instance", expr(_INSTANCE_HASH_EXPR)
        ).drop("value")
        mentions_df = materialize(mentions_df, "mentions")

        format_matches_df = mentions_df.filter("format IS NOT NULL")
        confirmed_df = format_matches_df.select(
            "instance", *alias_exprs(kind="format", confidence="1D")
        )
        if seeds_df is not None:
            user_seeds_df = seeds_df.dropna(subset=["kind", "value"])
            user_seeds_df = user_seeds_df.select(
                *alias_exprs(instance=_INSTANCE_HASH_EXPR, kind="kind", confidence="1D")
            )
            confirmed_df = confirmed_df.unionByName(user_seeds_df)
        # Secret-like codes seed patterns but aren't confirmed PII, since checksums look the same.
        secret_seeds_df = mentions_df.filter("generated").select(
            "instance", *alias_exprs(kind="'secret'", confidence="0.9D")
        )
        extracted_df = _bootstrap(
            _build_pattern_graph(keyed_df, mentions_df, config),
            confirmed_df.unionByName(secret_seeds_df),
            config,
        )

        known_df = materialize(
            _select_most_likely_kind(confirmed_df.unionByName(extracted_df)), "known"
        )
        span_expr = (
            "struct(start, stop, coalesce(format, kind) AS kind, "
            "isnotnull(format) AS by_format, confidence)"
        )
        detected_df = spread_join(mentions_df.drop("contexts"), known_df, ["instance"])
        return keep_result(
            detected_df.groupBy(*KEY_COLUMNS).agg(
                *alias_exprs(spans=f"sort_array(collect_set({span_expr}))")
            )
        )


def find_personal_data(
    documents_df: DataFrame,
    seeds_df: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans``, sorted by start offset, for each input row.

    A span has ``start`` and ``stop`` in code points, ``kind``, ``by_format`` and ``confidence``.
    Format matches are always included, and matches of different kinds may overlap. Once an
    identifier is known, it is reported regardless of context. Null and empty texts have no spans,
    and duplicate rows get identical spans.

    Args:
        seeds_df: Additional known identifiers, as ``kind`` and ``value``. May introduce new kinds.
    """
    keyed_df = add_document_keys(documents_df)
    with_spans_df = keyed_df.join(
        _detect_pii_spans(keyed_df, seeds_df, config), KEY_COLUMNS, "left"
    )
    return with_spans_df.select(
        "doc_id", *alias_exprs(spans="coalesce(spans, array())")
    )


def _redact_text(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["stop"])
    return "".join([*parts, text[cursor:]])


def _redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    pairs = (
        (text.as_py(), text_spans.as_py()) for text, text_spans in zip(texts, spans)
    )
    return pa.array(
        (text_spans and _redact_text(text, text_spans) for text, text_spans in pairs),
        pa.string(),
    )


def redact_personal_data(
    documents_df: DataFrame,
    seeds_df: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged and use the first span's placeholder. ``n_chars`` is updated when
    the text changes. Rows without spans are unchanged, including those with null text.
    """
    keyed_df = add_document_keys(documents_df)
    with_spans_df = keyed_df.select(*KEY_COLUMNS, "row").join(
        _detect_pii_spans(keyed_df, seeds_df, config), KEY_COLUMNS, "left"
    )
    text_to_redact = expr("if(isnull(spans), NULL, make_valid_utf8(string(row.text)))")
    redacted_text = arrow_udf(_redact_batch, "string")(text_to_redact, "spans")
    return replace_text(with_spans_df.withColumn("redacted", redacted_text), "redacted")
