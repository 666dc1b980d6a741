"""Count tokens without encoding the corpus.

Merges never cross pre-token boundaries, so each distinct pre-token is encoded once. A document's
token count is the sum of each pre-token's frequency times its piece count. Frequent pre-tokens
would be hot join keys, so they are joined map-side from a bounded broadcast; only rare ones are
shuffled.
"""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakeferry.functions.sql import alias_exprs
from lakeferry.llm.batches import Frequencies, slice_batches
from lakeferry.llm.documents import KEY_COLUMNS, add_document_keys
from lakeferry.llm.pre_tokens import load_tokenizer, read_tokenizer_definition
from lakeferry.llm.steps import materialize

# Together these cap the broadcast at 20 MB. They shift work between the broadcast and shuffle
# joins without affecting the counts.
BROADCAST_PRE_TOKENS = 500_000
BROADCAST_PRE_TOKEN_BYTES = 32
# The cost of a slice scales with its distinct pre-tokens, so large slices are cheaper overall.
_SLICE_BYTES = 5 * 2**20


def resolve_tokenizer_path(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def _count_pre_tokens(
    tokenizer_bc: Broadcast, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    tokenizer = load_tokenizer(tokenizer_bc.value)
    for batch in slice_batches(batches, limit=_SLICE_BYTES):
        counts = tokenizer.split(batch["text"])[1].value_counts()
        yield pa.record_batch(counts.flatten(), ["pre_token", "occurrences"])


def _pieces(tokenizer_bc: Broadcast, batches: Iterator) -> Iterator[pa.RecordBatch]:
    tokenizer = load_tokenizer(tokenizer_bc.value)
    for batch in batches:
        piece_counts = map(
            tokenizer.count_pieces, batch["pre_token"].to_numpy(zero_copy_only=False)
        )
        yield batch.append_column("pieces", pa.array(piece_counts, pa.int32()))


def _count_pre_tokens_per_text(
    tokenizer_bc: Broadcast, frequent_bc: Broadcast, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    """Yield each text's token count from frequent pre-tokens and its rare pre-token frequencies."""
    tokenizer = load_tokenizer(tokenizer_bc.value)
    for batch in slice_batches(batches, limit=_SLICE_BYTES):
        rows, pre_tokens = tokenizer.split(batch["text"])
        term_freqs = Frequencies.of(rows, pre_tokens.dictionary_encode())
        term_indices = (
            pc.index_in(frequent_bc.value["pre_token"], term_freqs.terms)
            .fill_null(-1)
            .to_numpy()
        )
        pieces_by_term = np.zeros(len(term_freqs.terms) + 1, np.int64)
        pieces_by_term[term_indices] = frequent_bc.value["pieces"].to_numpy()
        piece_counts = pieces_by_term[term_freqs.term]
        partial_counts = np.bincount(
            term_freqs.row, piece_counts * term_freqs.count, len(batch)
        ).astype(np.int64)

        is_rare = piece_counts == 0
        entries = pa.StructArray.from_arrays(
            [
                term_freqs.terms.take(term_freqs.term[is_rare]),
                term_freqs.count[is_rare],
            ],
            ["pre_token", "times"],
        )
        offsets = np.searchsorted(term_freqs.row[is_rare], np.arange(len(batch) + 1))
        rare_pre_tokens = pa.ListArray.from_arrays(offsets.astype(np.int32), entries)
        summary = batch.drop_columns("text").append_column(
            "counted", pa.array(partial_counts)
        )
        yield summary.append_column("rare", rare_pre_tokens)


def _select_frequent_pre_tokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Select up to ``limit`` frequent, short pre-tokens, using a histogram to avoid a full sort."""
    short_pre_tokens = vocabulary.filter(
        f"octet_length(pre_token) <= {BROADCAST_PRE_TOKEN_BYTES}"
    )
    tiered = short_pre_tokens.withColumn("tier", expr("int(4 * log2(occurrences))"))
    running_total, cutoff_tier = 0, -1
    for tier, tier_size in sorted(
        tiered.groupBy("tier").count().collect(), reverse=True
    ):
        running_total += tier_size
        if running_total > limit:
            cutoff_tier = tier
            break
    return (
        tiered.filter(f"tier > {cutoff_tier}").select("pre_token", "pieces").toArrow()
    )


def _expand_duplicate_rows(totals: DataFrame, block_size: int = 2**16) -> DataFrame:
    """Repeat each row ``copies`` times, exploding in two stages to keep the arrays small."""
    blocks = totals.selectExpr(
        "*", f"explode(sequence(1, copies, {block_size})) AS block"
    )
    return blocks.selectExpr(
        "*", f"explode(sequence(block, least(copies, block + {block_size - 1})))"
    )


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str | Path,
    broadcast_limit: int = BROADCAST_PRE_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, including duplicates.

    Counts match those of ``tokenizers`` or ``sentencepiece`` without added tokens, truncation or
    padding. A special token inside a text counts as one token for ``tokenizers`` and as plain text
    for ``sentencepiece``. Null and empty texts have no tokens.

    Args:
        tokenizer_path: a byte-level BPE ``.json`` or SentencePiece ``.model`` file. Only the
            driver needs access to it.
        broadcast_limit: maximum number of pre-tokens to broadcast instead of shuffling.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer_bc = sc.broadcast(read_tokenizer_definition(tokenizer_path))
    keyed_docs = add_document_keys(documents).select(
        *KEY_COLUMNS, "doc_id", "text", *alias_exprs(n_bytes="octet_length(text)")
    )

    schema = "pre_token string, occurrences bigint"
    batch_counts = keyed_docs.select("text").mapInArrow(
        partial(_count_pre_tokens, tokenizer_bc), schema
    )
    corpus_counts = batch_counts.groupBy("pre_token").agg(
        *alias_exprs(occurrences="sum(occurrences)")
    )
    vocabulary = corpus_counts.mapInArrow(
        partial(_pieces, tokenizer_bc), f"{schema}, pieces int"
    )
    vocabulary = materialize(vocabulary, "pre-tokens")

    frequent_bc = sc.broadcast(
        _select_frequent_pre_tokens(vocabulary, broadcast_limit).combine_chunks()
    )
    summaries = keyed_docs.mapInArrow(
        partial(_count_pre_tokens_per_text, tokenizer_bc, frequent_bc),
        "id bigint, version bigint, doc_id bigint, n_bytes int, counted bigint, "
        "rare array<struct<pre_token: string, times: bigint>>",
    )
    # Carry the partial count through the join in a leading sentinel entry that matches no key.
    sentinel_expr = (
        "struct(concat('text ', hash(id, version)) AS pre_token, counted AS times)"
    )
    entries = summaries.selectExpr(
        "*", f"posexplode(array_prepend(rare, {sentinel_expr}))"
    ).select(
        *KEY_COLUMNS,
        "col.*",
        *alias_exprs(
            doc_id="if(pos = 0, doc_id, NULL)", size="if(pos = 0, n_bytes, NULL)"
        ),
    )
    totals = (
        entries.join(vocabulary.select("pre_token", "pieces"), "pre_token", "left")
        .groupBy(*KEY_COLUMNS)
        .agg(
            *alias_exprs(
                doc_id="max(doc_id)",
                n_bytes="bigint(max(size))",
                n_tokens="sum(times * coalesce(pieces, 1)) DIV count(size)",
                copies="count(size)",
            )
        )
    )
    return _expand_duplicate_rows(totals).select("doc_id", "n_bytes", "n_tokens")
