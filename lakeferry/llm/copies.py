"""Group exact and near-duplicate texts so each group counts once in corpus statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce

from lakeferry.functions.sql import alias_exprs
from lakeferry.llm.simhash import find_near_duplicate_groups
from lakeferry.llm.steps import materialize_with_metrics
from lakeferry.operators.listed import MAX_BROADCAST_IDS
from lakeferry.operators.skew import spread_join

_HAS_DUPLICATES = "count > 1 OR version <> original"


class DuplicateGroups:
    """SimHash duplicate groups of keyed rows. A group's lowest ``version`` is its ``original``.

    Attributes:
        groups: the number of groups, including singletons.
    """

    def __init__(self, rows: DataFrame):
        members = find_near_duplicate_groups(
            rows.select(*alias_exprs(doc_id="version"), "text")
        )
        version_counts = members.groupBy(
            *alias_exprs(version="doc_id", original="component_id")
        ).count()
        version_counts, metrics = materialize_with_metrics(
            version_counts,
            "texts",
            groups="count_if(version = original)",
            copied=f"count_if({_HAS_DUPLICATES})",
        )
        self.groups = metrics["groups"]
        self._copied = version_counts.filter(_HAS_DUPLICATES).drop("count")
        self._are_few = metrics["copied"] <= MAX_BROADCAST_IDS

    def _joined(self, rows: DataFrame) -> DataFrame:
        if self._are_few:
            return rows.join(broadcast(self._copied), "version", "left")
        return spread_join(rows, self._copied, ["version"], "left")

    def with_original(self, rows: DataFrame) -> DataFrame:
        """Add the ``original`` of each row's group, joining on ``version``."""
        return self._joined(rows).withColumn(
            "original", coalesce("original", "version")
        )

    def original_texts(self, rows: DataFrame) -> DataFrame:
        """Return one ``text`` per group.

        Unique texts avoid a shuffle when the duplicate lookup is small enough to broadcast.
        """
        texts = self._joined(rows.select("version", "text"))
        deduplicated = texts.filter("original = version").select("text").distinct()
        return texts.filter("original IS NULL").select("text").unionByName(deduplicated)
