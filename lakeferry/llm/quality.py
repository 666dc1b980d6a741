"""Filter documents by heuristic rules and by their similarity to trusted text.

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets is fitted on the
trusted documents and another on the whole corpus (Xie et al., "Data selection for language
models via importance resampling", 2023). A document's score is its mean log-likelihood ratio.
Texts are deduplicated before fitting so that a large duplicate group cannot bias every score.
All logic uses native Spark expressions, and n-grams are partially aggregated before the shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, ln, xxhash64

from lakeferry.functions.sql import literal, alias_exprs
from lakeferry.llm.documents import KEY_COLUMNS, add_document_keys
from lakeferry.llm.steps import materialize_with_metrics
from lakeferry.operators.listed import MAX_BROADCAST_IDS
from lakeferry.operators.skew import spread_join

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

_WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")
_WORDS_EXPR = f"regexp_extract_all(text, {_WORD_PATTERN}, 0)"
# Weights and trusted fractions are fixed-point integers, so sums are independent of row order.
_FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class QualityModel:
    """Configuration for likelihood-ratio scoring.

    Attributes:
        threshold: minimum score to keep a document, in nats per n-gram. Text that is equally likely
            under both distributions scores about 0, so the default leaves a clean corpus intact.
        buckets: number of hash buckets in both multinomials, which bounds the broadcast weights.
        smoothing: pseudo-count added to every bucket in both multinomials, after scaling the corpus
            counts to the size of the trusted text. Rare n-grams that are missing from the trusted
            text by chance then get a near-zero weight.
        max_trusted: maximum number of documents used to fit the trusted multinomial, sampled by
            lowest id hash. The corpus multinomial uses all documents.
    """

    threshold: float = -0.1
    buckets: int = 2**18
    smoothing: float = 30.0
    max_trusted: int = 200_000


def _let(name: str, value: str, body: str) -> str:
    """Build a SQL let-binding that evaluates ``value`` once, even if lambdas in ``body`` use it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _repeated_word_count_expr() -> str:
    """Build SQL that counts the ``words`` covered by a repeated n-gram.

    Sorting makes equal n-grams adjacent. The hash is the first sort key, and the sort is skipped
    when all of a text's hashes are distinct.
    """
    ngram = ", ".join(f"words[i + {offset}]" for offset in range(WINDOW_WORDS))
    hashes = (
        f"transform(sequence(0, size(words) - {WINDOW_WORDS}), i -> xxhash64({ngram}))"
    )
    entry = f"named_struct('h', h, 'gram', concat_ws(' ', {ngram}), 'i', i)"
    is_duplicate = (
        "w.gram = get(ordered, j - 1).gram OR w.gram = get(ordered, j + 1).gram"
    )
    starts = _let(
        "ordered",
        f"sort_array(transform(hashes, (h, i) -> {entry}))",
        f"sort_array(filter(ordered, (w, j) -> {is_duplicate}).i)",
    )
    increments = (
        f"transform(starts, (s, k) -> least(get(starts, k + 1) - s, {WINDOW_WORDS}))"
    )
    covered_count = _let(
        "starts", starts, f"aggregate({increments}, 0, (total, step) -> total + step)"
    )
    all_distinct = "size(array_distinct(hashes)) = size(hashes)"
    repeated_count = _let("hashes", hashes, f"if({all_distinct}, 0, {covered_count})")
    return f"if(size(words) <= {WINDOW_WORDS}, 0, {repeated_count})"


def _add_quality_metrics(rows: DataFrame) -> DataFrame:
    """Add the metric columns through a generator, so downstream filters do not recompute them."""
    lines = f"filter(split(text, '\\n'), line -> line RLIKE {_WORD_PATTERN})"
    metrics = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_dup_lines": _let(
            "lines", lines, "size(lines) - size(array_distinct(lines))"
        ),
        "n_repeat_words": _repeated_word_count_expr(),
    }
    fields = ", ".join(f"bigint({sql}) AS {name}" for name, sql in metrics.items())
    fails_rules = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    generator = f"inline(transform(array({_WORDS_EXPR}), words -> struct({fields})))"
    return rows.selectExpr("*", generator).withColumn("base_failed", expr(fails_rules))


def _explode_hashed_ngrams(
    rows: DataFrame, buckets: int, *passthrough_cols: str
) -> DataFrame:
    """Emit two ``bucket`` rows per word: one for its unigram and one for the bigram it starts."""
    words = rows.select(
        *passthrough_cols, *alias_exprs(words=f"explode(array({_WORDS_EXPR}))")
    )
    bigrams_expr = (
        "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (word, next_word)"
    )
    bigrams = words.selectExpr(*passthrough_cols, bigrams_expr)
    hashes_expr = "explode(array(xxhash64(word), xxhash64(word, 2, next_word)))"
    hashed = bigrams.select(*passthrough_cols, *alias_exprs(gram=hashes_expr))
    return hashed.select(
        *passthrough_cols, *alias_exprs(bucket=f"pmod(gram, {buckets})")
    )


def _deduplicate_texts(rows: DataFrame, trusted_sample: DataFrame) -> DataFrame:
    """Return each distinct ``text`` with ``trust``, the fraction of its rows in the trusted sample.

    Unique texts are not shuffled if the set of duplicate hashes is small enough to broadcast.
    """
    rows = rows.select("doc_id", "text", *alias_exprs(content="xxhash64(text)"))
    duplicates = (
        rows.groupBy("content")
        .agg(*alias_exprs(copies="count(*)"))
        .filter("copies > 1")
    )
    duplicates, metrics = materialize_with_metrics(
        duplicates, "copied", size="count(*)"
    )
    if metrics["size"] <= MAX_BROADCAST_IDS:
        rows = rows.join(broadcast(duplicates), "content", "left")
    else:
        rows = spread_join(rows, duplicates, ["content"], "left")
    rows = rows.join(trusted_sample, "doc_id", "left").withColumn(
        "trust", expr(f"if(mark, {_FIXED_POINT_SCALE}, 0)")
    )
    deduplicated = rows.filter("copies IS NOT NULL").groupBy("text")
    deduplicated = deduplicated.agg(*alias_exprs(trust="ceil(sum(trust) / count(*))"))
    return (
        rows.filter("copies IS NULL").select("text", "trust").unionByName(deduplicated)
    )


def _compute_log_ratios(
    rows: DataFrame, trusted: DataFrame, model: QualityModel
) -> DataFrame:
    """Compute the log-likelihood ratio, as ``weight``, of each bucket seen in the corpus."""
    trusted_ids = trusted.select(*alias_exprs(doc_id="bigint(doc_id)")).distinct()
    sample = trusted_ids.orderBy(xxhash64("doc_id")).limit(model.max_trusted)
    sample = broadcast(sample.withColumn("mark", lit(True)))
    counts = _explode_hashed_ngrams(
        _deduplicate_texts(rows, sample), model.buckets, "trust"
    ).groupBy("bucket")
    counts = counts.agg(*alias_exprs(raw="count(*)", trusted="sum(trust)"))
    counts, totals = materialize_with_metrics(
        counts, "grams", raw="sum(raw)", trusted="sum(trusted)"
    )

    expected = col("raw") * ((totals["trusted"] or 0) / (totals["raw"] or 1))
    smoothing = model.smoothing * _FIXED_POINT_SCALE
    ratio = (col("trusted") + smoothing) / (expected + smoothing)
    return counts.select(
        "bucket", F.round(_FIXED_POINT_SCALE * ln(ratio)).cast("bigint").alias("weight")
    )


def _score_documents(
    documents: DataFrame, trusted: DataFrame, model: QualityModel
) -> DataFrame:
    rows = add_document_keys(documents)
    weights = broadcast(_compute_log_ratios(rows, trusted, model))
    weighted_ngrams = _explode_hashed_ngrams(rows, model.buckets, *KEY_COLUMNS).join(
        weights, "bucket", "left"
    )
    scores = weighted_ngrams.groupBy(*KEY_COLUMNS).agg(
        *alias_exprs(log_ratio=f"sum(weight) / count(*) / {_FIXED_POINT_SCALE}")
    )
    scored = (
        _add_quality_metrics(rows)
        .join(scores, KEY_COLUMNS, "left")
        .fillna({"log_ratio": 0.0})
    )
    meets_threshold = col("log_ratio") >= model.threshold
    return scored.withColumn("kept", ~col("base_failed") & meets_threshold)


def evaluate_quality(
    documents: DataFrame, trusted: DataFrame, model: QualityModel = QualityModel()
) -> DataFrame:
    """Compute quality metrics and a keep flag per row; ``trusted`` lists known-good ``doc_id``s.

    Words are split on ASCII whitespace. Returns ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` (words covered by a repeated 5-gram),
    ``base_failed`` (fewer than 10 words, or more than 20% repeated), ``log_ratio`` and ``kept``.
    The threshold is inclusive. Null and blank texts score 0 and fail, duplicate rows each get
    the same result, and every score is 0 if there are no trusted documents.
    """
    return _score_documents(documents, trusted, model).drop(*KEY_COLUMNS, "text", "row")


def drop_low_quality(
    documents: DataFrame, trusted: DataFrame, model: QualityModel = QualityModel()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns."""
    return _score_documents(documents, trusted, model).filter("kept").select("row.*")
