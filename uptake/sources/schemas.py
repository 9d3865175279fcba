"""Declared schemas of the raw and curated input tables.

Raw exports keep the source service's camelCase names; curated tables use snake_case.
Reading with a declared schema avoids inference passes over the data and makes a
schema drift in an export fail loudly at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B, TS, DT = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampType(),
    T.DateType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


AGENCIES = _schema(("agency_id", S), ("agency_name", S), ("parent_id", S))

RULE_STAGES = _schema(
    ("docket_id", S),
    ("docket_title", S),
    ("agency", S),
    ("document_type", S),
    ("posted_date", DT),
    ("year", I),
    ("comments", L),
)

RULE_DOCUMENTS = _schema(
    ("documentId", S),
    ("agencyId", S),
    ("docketId", S),
    ("documentType", S),
    ("subtype", S),
    ("frDocNum", S),
    ("title", S),
    ("postedDate", S),
    ("withdrawn", B),
    ("lastModifiedDate", TS),
)

DOCUMENT_HITS = T.StructType(
    RULE_DOCUMENTS.fields
    + [T.StructField("highlightedContent", S, True), T.StructField("searchTerm", S, True)]
)

COMMENT_HITS = _schema(
    ("documentId", S),
    ("agencyId", S),
    ("docketId", S),
    ("title", S),
    ("postedDate", S),
    ("organization", S),
    ("numberOfCommentsReceived", L),
    ("highlightedContent", S),
    ("commentText", S),
    ("documentType", S),
    ("commentOnDocumentId", S),
    ("withdrawn", B),
    ("lastModifiedDate", TS),
    ("searchTerm", S),
)

CODED_COMMENTS = _schema(
    ("seq", L),
    ("document_id", S),
    ("docket_id", S),
    ("agency", S),
    ("posted_date", DT),
    ("organization", S),
    ("org_type", S),
    ("coalition", S),
    ("coalition_type", S),
    ("coalition_size", L),
    ("position", S),
    ("success", D),
    ("success1", S),
    ("success2", S),
    ("success3", S),
    ("comment_type", S),
    ("campaign_", B),
    ("business", B),
)

COALITIONS_CODED = _schema(
    ("coalition_id", S),
    ("docket_id", S),
    ("agency", S),
    ("coalition_type", S),
    ("coalition_success", D),
)

DOCKET_PAGES = _schema(
    ("page_id", L), ("docket_id", S), ("url", S), ("fetched_at", TS), ("html", S)
)

BULK_COMMENTS = _schema(("bulk_id", L), ("docket_id", S), ("posted_date", DT), ("comment_text", S))

SCHEMAS: dict[str, T.StructType] = {
    "agencies": AGENCIES,
    "rule_stages": RULE_STAGES,
    "rule_documents": RULE_DOCUMENTS,
    "document_hits": DOCUMENT_HITS,
    "comment_hits": COMMENT_HITS,
    "coded_comments": CODED_COMMENTS,
    "coalitions_coded": COALITIONS_CODED,
    "docket_pages": DOCKET_PAGES,
    "bulk_comments": BULK_COMMENTS,
}

RAW_EXPORTS = ("rule_documents", "document_hits", "comment_hits")
