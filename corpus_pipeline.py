"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns. The first stage drops null and empty texts and the
second drops duplicate rows, but every stage also handles such rows when run on its own.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakeferry.llm.decontamination import drop_contaminated
from lakeferry.llm.packing import pack_sequences
from lakeferry.llm.pii import redact_personal_data
from lakeferry.llm.quality import drop_low_quality
from lakeferry.llm.sequences import token_sequences
from lakeferry.llm.simhash import drop_near_duplicates
from lakeferry.llm.steps import working_space
from lakeferry.llm.stored import StageStore
from lakeferry.llm.tables import read_corpus_table, read_trusted_document_ids
from lakeferry.llm.token_counts import count_tokens, resolve_tokenizer_path
from lakeferry.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or dissimilar to the trusted documents."""
    return drop_low_quality(docs, read_trusted_document_ids(spark, data_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the lowest id. Texts with no words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents containing a benchmark passage. Null, empty and duplicate rows are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and texts without PII are unchanged."""
    return redact_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences. Documents with no tokens are returned unassigned."""
    return pack_sequences(count_tokens(docs, resolve_tokenizer_path()))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("best_fit_packing", pack),
]


def _run_stages(spark: SparkSession, data_dir: str, stages: list) -> DataFrame:
    """Run the stages recursively, deleting each intermediate result once the next is written."""
    if not stages:
        return read_corpus_table(spark, data_dir, "documents")
    *upstream_stages, (_, stage) = stages
    with working_space(spark) as materialize:
        return materialize(
            stage(spark, _run_stages(spark, data_dir, upstream_stages), data_dir)
        )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet."""
    return _run_stages(spark, data_dir, STAGES)


def export(spark: SparkSession, data_dir: str, output: str) -> dict[str, int]:
    """Like ``run``, but persist each stage under ``output`` and include token ids in the sequences.

    Returns each stage's row count, keyed by its ``StageStore`` name. Rerunning after an
    interruption resumes after the last completed stage. Use a new ``output`` if the input changes.
    """
    store = StageStore(spark, output)
    docs = read_corpus_table(spark, data_dir, "documents")
    cleaning_stages = dict(STAGES[:-1])
    for name, stage in cleaning_stages.items():
        docs = store.finish(name, data_dir, partial(stage, spark, docs, data_dir))
    store.finish(
        "sequences", data_dir, partial(token_sequences, docs, resolve_tokenizer_path())
    )
    return {
        name: store.record(name)["row_count"]
        for name in (*cleaning_stages, "sequences")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Export the corpus given on the command line and print each stage's row count."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and write training sequences."
    )
    parser.add_argument("--source", required=True, help="folder of input tables")
    parser.add_argument(
        "--output", required=True, help="new folder, or that of a stopped run"
    )
    args = parser.parse_args(argv)
    for name, row_count in export(build_session(), args.source, args.output).items():
        print(f"{name:<28}{row_count:>16,}")


if __name__ == "__main__":
    main()
