"""Read the corpus tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from lakeferry.sources.exports import resolve_export_path


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read all columns of the ``documents``, ``pages``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(resolve_export_path(spark, folder, table))


def read_trusted_document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ids of documents labelled as high quality."""
    return (
        read_corpus_table(spark, folder, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )
