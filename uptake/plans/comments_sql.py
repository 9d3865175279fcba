"""Reference SQL (DuckDB dialect) for comment-side and document-hit jobs, used by tests."""

from uptake.plans.panel_sql import PANEL_CTES, _EXCLUDED

# One row per comment id with derived docket (copies of an id are identical rows).
COMMENTS_CTE = """
WITH comments AS (
  SELECT DISTINCT documentId AS id, regexp_replace(documentId, '-[0-9]+$', '') AS docket_id,
         agencyId AS agency_id, organization, numberOfCommentsReceived AS number_of_comments_received,
         highlightedContent AS highlighted_content, commentText AS comment_text
  FROM comment_hits
)
"""

CLEAN_HIT_SNIPPETS_SQL = """
SELECT DISTINCT documentId, highlightedContent,
  trim(regexp_replace(regexp_replace(regexp_replace(
    replace(regexp_replace(highlightedContent, '.mark..em.|./em../mark.', '', 'g'), '&hellip;&nbsp;', ' '),
    '[^A-z0-9 .,?!;&<>]', ' ', 'g'), '[()\\[\\]]', '', 'g'), ' +', ' ', 'g')) AS summary
FROM document_hits WHERE highlightedContent IS NOT NULL
"""

DUPLICATE_DOCUMENT_KEYS_SQL = """
WITH d AS (
  SELECT DISTINCT documentId, docketId, documentType, subtype FROM rule_documents
  WHERE documentType IN ('Proposed Rule', 'Rule')
),
g AS (
  SELECT docketId, documentType, subtype, count(DISTINCT documentId) AS n FROM d
  GROUP BY ALL HAVING count(DISTINCT documentId) > 1
)
SELECT d.documentId, d.docketId, d.documentType, d.subtype, g.n
FROM d JOIN g ON d.docketId IS NOT DISTINCT FROM g.docketId AND d.documentType IS NOT DISTINCT FROM g.documentType
  AND d.subtype IS NOT DISTINCT FROM g.subtype
"""

PHRASE_COMMENTS_SQL = COMMENTS_CTE + """
SELECT id, docket_id,
       coalesce(contains(lower(highlighted_content), 'environmental justice'), false) AS in_excerpt,
       coalesce(contains(lower(comment_text), 'environmental justice'), false) AS in_text
FROM comments
WHERE coalesce(contains(lower(highlighted_content), 'environmental justice'), false)
   OR coalesce(contains(lower(comment_text), 'environmental justice'), false)
"""

ORGANIZATION_LEADERBOARD_SQL = COMMENTS_CTE + """
, named AS (
  SELECT regexp_replace(organization, '^\\s+|\\s+$', '', 'g') AS organization, docket_id,
         number_of_comments_received
  FROM comments WHERE organization IS NOT NULL AND organization <> 'NA'
)
SELECT organization,
       CASE WHEN length(organization) < 10 THEN upper(organization) ELSE organization END AS display_name,
       count(DISTINCT docket_id) AS dockets, count(*) AS unique_comments,
       coalesce(sum(number_of_comments_received), 0) AS total_comments
FROM named
WHERE NOT regexp_matches(organization, '(unknown|404error|broken link|anonymous|knowwho|individuals|n/a)|^(NA|N)$', 'i')
GROUP BY organization
"""

ORGANIZATION_DOCKETS_SQL = PANEL_CTES.replace("WITH docs AS", "WITH comments AS (\n  SELECT DISTINCT documentId AS id, regexp_replace(documentId, '-[0-9]+$', '') AS docket_id, organization, numberOfCommentsReceived AS number_of_comments_received FROM comment_hits\n),\ndocs AS", 1) + """
, cells AS (
  SELECT organization, docket_id, count(*) AS unique_comments,
         coalesce(sum(number_of_comments_received), 0) AS total_comments
  FROM comments
  WHERE organization IS NOT NULL AND organization <> 'NA'
    AND docket_id IN (SELECT docket_id FROM panel WHERE document_type = 'Rule')
  GROUP BY organization, docket_id
)
SELECT organization, docket_id, unique_comments, total_comments,
       count(*) OVER (PARTITION BY organization) AS org_dockets
FROM cells
"""

SELECT_ORGANIZED_COMMENTS_SQL = COMMENTS_CTE + """
, normed AS (
  SELECT id, docket_id, number_of_comments_received,
         trim(regexp_replace(lower(comment_text), '\\s+', ' ', 'g')) AS norm
  FROM comments WHERE comment_text IS NOT NULL
),
worded AS (
  SELECT *, CASE WHEN norm = '' THEN 0 ELSE len(string_split(norm, ' ')) END AS words FROM normed
)
SELECT min(id) AS id, arg_min(docket_id, id) AS docket_id, count(DISTINCT id) AS copies,
       count(DISTINCT docket_id) AS dockets, sum(coalesce(number_of_comments_received, 1)) AS weighted,
       max(words) AS words
FROM worded WHERE words >= 10
GROUP BY norm HAVING count(DISTINCT id) >= 2
"""

COMMENT_VOLUME_HISTOGRAM_SQL = COMMENTS_CTE + """
, x AS (SELECT log10(count(DISTINCT id)) AS x FROM comments GROUP BY docket_id),
s AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 30 AS w FROM x),
b AS (
  SELECT CASE WHEN s.w > 0 THEN least(CAST(floor((x.x - s.lo) / s.w) AS INTEGER) + 1, 30) ELSE 1 END AS bin
  FROM x, s
)
SELECT g.bin, s.lo + (g.bin - 1) * s.w AS lower, s.lo + g.bin * s.w AS upper,
       coalesce((SELECT count(*) FROM b WHERE b.bin = g.bin), 0) AS n
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31)) g, s
"""

PHRASE_AGENCIES_SQL = f"""
SELECT string_agg(agencyId, ''', ''' ORDER BY agencyId) AS agencies, count(*) AS n FROM (
  SELECT DISTINCT agencyId FROM document_hits
  WHERE documentType IN ('Proposed Rule', 'Rule') AND (subtype IS NULL OR subtype NOT IN ({_EXCLUDED}))
    AND agencyId IS NOT NULL
)
"""
