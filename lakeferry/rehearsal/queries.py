"""Entry points for the rehearsal jobs, each taking a Spark session and an export folder."""

from pyspark.sql import DataFrame, SparkSession

from lakeferry.functions.sql import literal, alias_exprs
from lakeferry.rehearsal import synthetic
from lakeferry.rehearsal.defects import mark_defects, apply_marked_defects
from lakeferry.rehearsal.subset import write_subset
from lakeferry.sources.exports import read_table
from lakeferry.sources.frames import union_all
from lakeferry.sources.scratch import new_scratch_path


def inject_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Write a copy of bookings with exact defect counts, and return the rows with defect flags."""
    bookings = read_table(spark, folder, "bookings")
    defects = synthetic.build_booking_defects(bookings.count())
    marked = mark_defects(bookings, defects)
    apply_marked_defects(marked, defects).write.parquet(
        f"{new_scratch_path(spark, 'spoiled')}/bookings"
    )
    return marked


def rehearsal_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Write a 5% sample of the exports with ids preserved, and return the sampled ids."""
    subset = write_subset(spark, folder, new_scratch_path(spark, "subset"))

    def select_ids(table: str, df: DataFrame) -> DataFrame:
        keys = ("customer_id", "hotel_id", "booking_id")
        columns = {
            key: f"bigint({key if key in df.columns else 'NULL'})" for key in keys
        }
        return df.select(*alias_exprs(table_name=literal(table), **columns))

    return union_all(select_ids(table, df) for table, df in subset.items())
