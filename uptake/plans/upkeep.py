"""Keeping the panel up to date: only dockets that a new export concerns are computed again.

Every row of the panel depends on the records of its own docket alone. An export therefore concerns
the dockets that its rows name; their panel rows are built from all records known by then, and all
others are taken from the earlier panel as they are.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.functions.text import parent_id
from uptake.plans import panel as P
from uptake.plans import refresh as R

#: Columns whose changes are reported, in this order.
WATCHED = ("year", "mention_comments", "in_draft", "in_final", "in_comments")


@dataclass(frozen=True)
class Records:
    """The raw tables behind a panel."""

    rule_stages: DataFrame
    rule_documents: DataFrame
    document_hits: DataFrame
    comment_hits: DataFrame

    def of_dockets(self, dockets: DataFrame) -> Records:
        """The records of some dockets; ``dockets`` has a ``docket_id`` per row."""
        keys = {"rule_stages": F.col("docket_id"), "comment_hits": parent_id("documentId")}
        parts = {}
        for name in (f.name for f in fields(self)):
            rows = getattr(self, name).withColumn("__docket", keys.get(name, F.col("docketId")))
            parts[name] = rows.join(dockets.select(F.col("docket_id").alias("__docket")), "__docket", "left_semi").drop("__docket")
        return Records(**parts)

    def where(self, condition: Column) -> Records:
        """The rows of the dated exports that meet ``condition``, and the whole stage snapshot."""
        dated = {f.name: getattr(self, f.name).where(condition) for f in fields(self) if f.name != "rule_stages"}
        return Records(self.rule_stages, **dated)

    def dockets(self) -> DataFrame:
        """Dockets that the dated exports name."""
        ids = self.rule_documents.select(F.col("docketId").alias("docket_id"))
        ids = ids.unionByName(self.document_hits.select(F.col("docketId").alias("docket_id")))
        return ids.unionByName(self.comment_hits.select(parent_id("documentId").alias("docket_id"))).distinct()


def panel_of(records: Records) -> DataFrame:
    """The panel built from all ``records``."""
    documents, _ = R.validate_document_export(records.rule_documents)
    mentions = R.refresh_mentions(records.document_hits, records.comment_hits)
    return P.build_panel(R.refresh_documents(documents, records.rule_stages), mentions, records.comment_hits)


def updated_panel(earlier: DataFrame, records: Records, arrived: DataFrame) -> DataFrame:
    """``earlier`` with the dockets in ``arrived`` built again from all ``records`` known now.

    Equals the panel of all records, however they were spread over exports; an export that is loaded
    again changes nothing.
    """
    again = panel_of(records.of_dockets(arrived))
    return earlier.join(arrived.select("docket_id"), "docket_id", "left_anti").unionByName(again)


def panel_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Rows of ``later`` that are new or differ in a watched column, with the names of those columns."""
    keys = ["docket_id", "document_type"]
    old = earlier.select(*keys, F.lit(False).alias("is_new"), F.struct(*WATCHED).alias("old"))
    rows = later.select(*keys, *WATCHED).join(old, keys, "left").withColumn("is_new", F.coalesce("is_new", F.lit(True)))
    names = [F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in WATCHED]
    differing = F.when(F.col("is_new"), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*names)))
    rows = rows.withColumn("changed", differing).where(F.col("is_new") | (F.size("changed") > 0))
    return rows.select(*keys, "is_new", "changed", *WATCHED)
