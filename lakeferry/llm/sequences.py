"""Build packed token sequences for training.

Each document is tokenized once, and packing uses only the token counts. Token ids are shuffled
only to join them to their placements and to group them, with at most one sequence per group.
"""

from collections.abc import Iterator, Mapping
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from lakeferry.functions.sql import alias_exprs
from lakeferry.llm.batches import ranges, slice_batches
from lakeferry.llm.documents import KEY_COLUMNS, add_document_keys
from lakeferry.llm.packing import (
    SEQUENCE_COSTS,
    get_max_sequence_length,
    pack_sequences,
)
from lakeferry.llm.pre_tokens import load_tokenizer, read_tokenizer_definition
from lakeferry.llm.steps import materialize
from lakeferry.operators.skew import spread_join

_PRE_TOKEN_CACHE_SIZE = 2**17


def _encode(
    definition: Broadcast, max_length: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    """Tokenize each text and chunk its token ids at the same boundaries that packing uses."""
    tokenizer = load_tokenizer(definition.value)
    encode = lru_cache(_PRE_TOKEN_CACHE_SIZE)(tokenizer.encode)
    for batch in slice_batches(batches):
        row_ids, pre_tokens = tokenizer.split(batch["text"])
        distinct = pre_tokens.dictionary_encode()
        encoded = pa.array(
            map(encode, distinct.dictionary.to_pylist()), pa.list_(pa.int32())
        )
        encoded = encoded.take(distinct.indices)
        token_counts = np.bincount(row_ids, encoded.value_lengths(), len(batch)).astype(
            np.int64
        )

        n_chunks = -(-token_counts // max_length)
        chunk_rows = np.arange(len(batch)).repeat(n_chunks)
        offsets = max_length * ranges(0 * n_chunks, n_chunks)
        bounds = np.append(
            (token_counts.cumsum() - token_counts)[chunk_rows] + offsets,
            token_counts.sum(),
        )
        yield (
            batch.select(KEY_COLUMNS)
            .take(chunk_rows)
            .append_column("doc_offset", pa.array(offsets))
            .append_column("n_tokens", pa.array(np.diff(bounds)))
            .append_column(
                "ids", pa.ListArray.from_arrays(np.int32(bounds), encoded.flatten())
            )
        )


def token_sequences(
    documents: DataFrame,
    tokenizer_path: str | Path,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize the documents and return one row per sequence produced by ``pack_sequences``.

    Returns ``sequence_id``, ``token_ids`` padded to the sequence length, and the ordered
    ``pieces``, each with ``sequence_offset``, ``n_tokens``, ``doc_id`` and ``doc_offset``. No
    separator token is inserted between pieces; build attention masks from their boundaries. Null
    and empty texts are skipped, duplicate rows are each packed, and different texts that share an
    id keep their own tokens.

    Args:
        tokenizer_path: path to a byte-level BPE ``.json`` or SentencePiece ``.model`` file.
        costs: maps each allowed sequence length to the cost of one sequence of that length.
    """
    definition = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer_definition(tokenizer_path)
    )
    keyed_docs = add_document_keys(documents)
    encoded = (
        keyed_docs.select(*KEY_COLUMNS, "text")
        .dropDuplicates(KEY_COLUMNS)
        .mapInArrow(
            partial(_encode, definition, get_max_sequence_length(costs)),
            "id bigint, version bigint, doc_offset bigint, n_tokens bigint, ids array<int>",
        )
    )
    encoded = materialize(encoded, "encoded")

    totals = encoded.groupBy(*KEY_COLUMNS).agg(*alias_exprs(n_tokens="sum(n_tokens)"))
    token_counts = spread_join(
        keyed_docs.select(*KEY_COLUMNS, "doc_id"), totals, KEY_COLUMNS
    )
    placements = materialize(
        pack_sequences(token_counts, costs, carry=KEY_COLUMNS), "placed"
    )
    token_ids = encoded.drop("n_tokens")
    chunks = spread_join(
        placements, token_ids, [*KEY_COLUMNS, "doc_offset"], salt_by=["sequence_id"]
    )

    chunk_expr = (
        "struct(struct(sequence_offset, n_tokens, doc_id, doc_offset) AS piece, ids)"
    )
    sequences = chunks.groupBy("sequence_id", "sequence_length").agg(
        *alias_exprs(
            parts=f"sort_array(collect_list({chunk_expr}))", used="int(sum(n_tokens))"
        )
    )
    padded_ids = (
        f"concat(flatten(parts.ids), array_repeat({pad_id:d}, sequence_length - used))"
    )
    return sequences.select(
        "sequence_id", *alias_exprs(token_ids=padded_ids, pieces="parts.piece")
    )
