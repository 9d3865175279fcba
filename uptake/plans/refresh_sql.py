"""Reference SQL (DuckDB dialect) for the refresh jobs, used by tests."""

from uptake.plans.panel_sql import PANEL_CTES

REFRESH_DOCUMENTS_SQL = PANEL_CTES + "SELECT * FROM stages"

REFRESH_MENTIONS_SQL = PANEL_CTES + """
SELECT docket_id, agency, draft_hit, final_hit, comment_hit,
       CASE WHEN final_hit AND NOT draft_hit THEN 'draft lacked phrase'
            WHEN final_hit AND draft_hit THEN 'draft had phrase' END AS cohort
FROM mentions
JOIN (SELECT docket_id, min(agency) AS agency FROM (
        SELECT docketId AS docket_id, agencyId AS agency FROM doc_hits
        UNION ALL SELECT docket_id, agencyId FROM comment_keys) GROUP BY docket_id) USING (docket_id)
"""

LOAD_DOCUMENT_EXPORT_SQL = """
SELECT DISTINCT documentId AS id, agencyId AS agency_id, docketId AS docket_id, documentType AS document_type,
       subtype, frDocNum AS fr_doc_num, title,
       CAST(try_strptime(left(postedDate, 10), '%Y-%m-%d') AS DATE) AS posted_date,
       CAST(year(CAST(try_strptime(left(postedDate, 10), '%Y-%m-%d') AS DATE)) AS INTEGER) AS year,
       withdrawn, CAST(lastModifiedDate AS TIMESTAMP) AS last_modified_date
FROM rule_documents
WHERE postedDate IS NOT NULL AND length(left(postedDate, 10)) = 10
  AND try_strptime(left(postedDate, 10), '%Y-%m-%d') IS NOT NULL
"""

INGEST_COMMENT_HITS_SQL = """
SELECT DISTINCT documentId AS id, regexp_replace(documentId, '-[0-9]+$', '') AS docket_id, agencyId AS agency_id,
       title,
       CASE WHEN length(left(postedDate, 10)) = 10
            THEN CAST(try_strptime(left(postedDate, 10), '%Y-%m-%d') AS DATE) END AS posted_date,
       organization, numberOfCommentsReceived AS number_of_comments_received,
       highlightedContent AS highlighted_content, commentText AS comment_text,
       commentOnDocumentId AS comment_on_id, withdrawn, CAST(lastModifiedDate AS TIMESTAMP) AS last_modified_date
FROM comment_hits
"""
