"""Reference SQL (DuckDB dialect) for the panel, its cohorts and their rate tables.

Each statement reads the input tables as views named after them and restates a job's result
independently of the DataFrame code, for use in tests. Ties between candidate stage rows are
broken the same way as the jobs do, so results are comparable row for row.
"""

from uptake.plans.refresh import EXCLUDED_SUBTYPES

_EXCLUDED = ", ".join("'" + s.replace("'", "''") + "'" for s in EXCLUDED_SUBTYPES)

# Common table expressions: stages, mentions, panel, profile, cohorts, added, changes, changed.
PANEL_CTES = f"""
WITH docs AS (
  SELECT DISTINCT documentId AS id, agencyId AS agency_id, docketId AS docket_id,
         documentType AS document_type, subtype, title,
         CAST(try_strptime(left(postedDate, 10), '%Y-%m-%d') AS DATE) AS posted_date
  FROM rule_documents
  WHERE postedDate IS NOT NULL AND length(left(postedDate, 10)) = 10
    AND try_strptime(left(postedDate, 10), '%Y-%m-%d') IS NOT NULL
),
new_docs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY docket_id, document_type
                                 ORDER BY posted_date DESC, id DESC) AS rn
    FROM docs
    WHERE document_type IN ('Proposed Rule', 'Rule')
      AND (subtype IS NULL OR subtype NOT IN ({_EXCLUDED}))
  ) WHERE rn = 1
),
candidates AS (
  SELECT DISTINCT docket_id, document_type, agency, docket_title, posted_date, year, comments
  FROM rule_stages
  UNION ALL
  SELECT docket_id, document_type, agency_id, title, posted_date,
         CAST(year(posted_date) AS INTEGER), CAST(NULL AS BIGINT)
  FROM new_docs
),
stages AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY docket_id, document_type
      ORDER BY year DESC NULLS LAST, posted_date DESC NULLS LAST, comments DESC NULLS LAST,
               agency DESC NULLS LAST, docket_title DESC NULLS LAST) AS rn
    FROM candidates
  ) WHERE rn = 1
),
doc_hits AS (
  SELECT * FROM document_hits
  WHERE documentType IN ('Proposed Rule', 'Rule')
    AND (subtype IS NULL OR subtype NOT IN ({_EXCLUDED}))
),
comment_keys AS (
  SELECT regexp_replace(documentId, '-[0-9]+$', '') AS docket_id, documentId, agencyId
  FROM comment_hits
),
mentions AS (
  SELECT docket_id,
         bool_or(d) AS draft_hit, bool_or(f) AS final_hit, bool_or(c) AS comment_hit
  FROM (
    SELECT docketId AS docket_id, documentType = 'Proposed Rule' AS d,
           documentType = 'Rule' AS f, false AS c FROM doc_hits
    UNION ALL
    SELECT docket_id, false, false, true FROM comment_keys
  ) GROUP BY docket_id
),
mention_counts AS (
  SELECT docket_id, count(DISTINCT documentId) AS mention_comments
  FROM comment_keys GROUP BY docket_id
),
panel AS (
  SELECT s.docket_id, s.document_type, s.agency, s.docket_title, s.posted_date,
         CAST(year(s.posted_date) AS INTEGER) AS year,
         '`' || strftime(s.posted_date, '%y') AS year_label,
         CASE WHEN s.posted_date < DATE '2001-01-20' THEN 'Clinton'
              WHEN s.posted_date < DATE '2009-01-20' THEN 'G. W. Bush'
              WHEN s.posted_date < DATE '2017-01-17' THEN 'Obama'
              WHEN s.posted_date < DATE '2021-01-17' THEN 'Trump'
              WHEN s.posted_date < DATE '2025-01-17' THEN 'Biden'
              ELSE 'Harris' END AS era,
         s.comments,
         coalesce(mc.mention_comments, 0) AS mention_comments,
         CASE WHEN coalesce(mc.mention_comments, 0) = 1 THEN 0
              ELSE coalesce(mc.mention_comments, 0) END AS mention_comments_recoded,
         coalesce(m.draft_hit, false) AS in_draft,
         coalesce(m.final_hit, false) AS in_final,
         coalesce(m.comment_hit, false) AS in_comments
  FROM stages s
  LEFT JOIN mention_counts mc ON mc.docket_id = s.docket_id
  LEFT JOIN mentions m ON m.docket_id = s.docket_id
  WHERE s.document_type IN ('Proposed Rule', 'Rule') AND s.posted_date > DATE '1993-01-20'
),
profile AS (
  SELECT agency,
         count(*) FILTER (WHERE in_final) AS final_mention_rows,
         count(*) FILTER (WHERE in_draft) AS draft_mention_rows,
         coalesce(sum(mention_comments_recoded), 0) AS comment_mentions,
         count(DISTINCT docket_id) AS dockets,
         count(DISTINCT docket_id) FILTER (WHERE in_final) AS final_mention_dockets,
         (count(DISTINCT docket_id) FILTER (WHERE in_final)) / count(DISTINCT docket_id) AS final_mention_share
  FROM panel GROUP BY agency HAVING count(*) FILTER (WHERE in_final) > 0
),
cohorts AS (
  SELECT p.*,
         CASE WHEN p.document_type = 'Rule' THEN NOT EXISTS (
           SELECT 1 FROM panel q WHERE q.docket_id = p.docket_id AND q.document_type = 'Proposed Rule'
             AND EXISTS (SELECT 1 FROM profile pr WHERE pr.agency IS NOT DISTINCT FROM q.agency))
         END AS direct
  FROM panel p
  WHERE EXISTS (SELECT 1 FROM profile pr WHERE pr.agency IS NOT DISTINCT FROM p.agency)
    AND NOT (p.document_type = 'Rule' AND p.in_draft AND NOT p.in_final)
),
finals AS (
  SELECT p.*, pr.final_mention_share
  FROM panel p LEFT JOIN profile pr ON p.agency IS NOT DISTINCT FROM pr.agency
  WHERE p.document_type = 'Rule'
),
added AS (
  SELECT f.docket_id, f.agency, f.era, f.year, f.comments, f.mention_comments,
         f.mention_comments_recoded, f.in_comments, f.final_mention_share, f.in_final AS added
  FROM finals f
  WHERE f.docket_id IN (SELECT docket_id FROM cohorts
                        WHERE document_type = 'Rule' AND NOT direct AND NOT in_draft)
),
excerpts AS (
  SELECT DISTINCT docketId AS docket_id, documentType AS document_type,
    trim(regexp_replace(
      regexp_replace(
        regexp_replace(
          replace(regexp_replace(highlightedContent, '.mark..em.|./em../mark.', '', 'g'),
                  '&hellip;&nbsp;', ' '),
          '[^A-z0-9 .,?!;&<>]', ' ', 'g'),
        '[()\\[\\]]', '', 'g'),
      ' +', ' ', 'g')) AS summary
  FROM doc_hits WHERE highlightedContent IS NOT NULL
),
changes AS (
  SELECT f.docket_id, f.summary AS final, d.summary AS draft,
         coalesce(m.comment_hit, false) AS in_comments,
         NOT contains(lower(d.summary), lower(f.summary)) AS changed
  FROM excerpts f JOIN excerpts d ON f.docket_id = d.docket_id
  LEFT JOIN mentions m ON m.docket_id = f.docket_id
  WHERE f.document_type = 'Rule' AND d.document_type = 'Proposed Rule'
    AND f.summary <> '' AND d.summary <> ''
),
changed AS (
  SELECT f.docket_id, f.agency, f.era, f.year, f.comments, f.mention_comments,
         f.mention_comments_recoded, f.in_comments, f.final_mention_share, c.changed
  FROM finals f
  JOIN (SELECT docket_id, bool_or(changed) AS changed FROM changes GROUP BY docket_id) c
    ON c.docket_id = f.docket_id
  WHERE f.docket_id IN (SELECT docket_id FROM cohorts
                        WHERE document_type = 'Rule' AND in_draft AND in_final)
)
"""

BUILD_PANEL_SQL = PANEL_CTES + "SELECT * FROM panel"
AGENCY_PROFILE_SQL = PANEL_CTES + "SELECT * FROM profile"
STAGE_COHORTS_SQL = PANEL_CTES + (
    "SELECT docket_id, document_type, agency, era, year, comments, in_draft, in_final, "
    "in_comments, direct FROM cohorts"
)
ADDED_COHORT_SQL = PANEL_CTES + "SELECT * FROM added"
CHANGED_COHORT_SQL = PANEL_CTES + "SELECT * FROM changed"
SNIPPET_CHANGES_SQL = PANEL_CTES + "SELECT * FROM changes"

ADDED_RESPONSE_RATES_SQL = PANEL_CTES + """
SELECT in_comments, count(*) FILTER (WHERE NOT added) AS not_added,
       count(*) FILTER (WHERE added) AS added,
       CAST(round_even(100.0 * count(*) FILTER (WHERE added) / count(*), 0) AS BIGINT) AS percent
FROM added GROUP BY in_comments
"""

CHANGED_RESPONSE_RATES_SQL = PANEL_CTES + """
SELECT in_comments, count(*) FILTER (WHERE NOT changed) AS same,
       count(*) FILTER (WHERE changed) AS changed,
       CAST(round_even(100.0 * count(*) FILTER (WHERE changed) / count(*), 0) AS BIGINT) AS percent
FROM changed GROUP BY in_comments
"""

RESPONSE_RATES_BY_ERA_SQL = PANEL_CTES + """
SELECT era, in_comments, count(*) FILTER (WHERE NOT added) AS not_added,
       count(*) FILTER (WHERE added) AS added,
       CAST(round_even(100.0 * count(*) FILTER (WHERE added) / count(*), 0) AS BIGINT) AS percent
FROM added GROUP BY era, in_comments
"""

RESPONSE_RATES_BY_AGENCY_SQL = PANEL_CTES + """
SELECT agency, in_comments, count(*) FILTER (WHERE NOT added) AS not_added,
       count(*) FILTER (WHERE added) AS added,
       CAST(round_even(100.0 * count(*) FILTER (WHERE added) / count(*), 0) AS BIGINT) AS percent
FROM added GROUP BY agency, in_comments
"""

RESPONSE_RATES_BY_SHARE_SQL = PANEL_CTES + """
, m AS (
  SELECT median(final_mention_share) AS median_share
  FROM (SELECT DISTINCT agency, final_mention_share FROM added WHERE final_mention_share IS NOT NULL)
)
SELECT final_mention_share > median_share AS share_above_median, in_comments, median_share,
       count(*) FILTER (WHERE NOT added) AS not_added,
       count(*) FILTER (WHERE added) AS added,
       CAST(round_even(100.0 * count(*) FILTER (WHERE added) / count(*), 0) AS BIGINT) AS percent
FROM added CROSS JOIN m GROUP BY ALL
"""

AGENCY_UPTAKE_TREND_SQL = PANEL_CTES + """
SELECT agency, year, count(*) AS finals, count(*) FILTER (WHERE added) AS added,
       (count(*) FILTER (WHERE added)) / count(*) AS share
FROM added GROUP BY agency, year
"""

TRANSITION_COUNTS_SQL = PANEL_CTES + """
SELECT in_comments, era,
       CASE WHEN in_draft AND in_final THEN 'both' WHEN in_final THEN 'final only'
            WHEN in_draft THEN 'draft only' ELSE 'neither' END AS transition,
       count(*) AS n
FROM panel WHERE document_type = 'Rule' GROUP BY ALL
"""

MENTION_RATES_BY_YEAR_SQL = PANEL_CTES + """
SELECT document_type, year,
       count(*) FILTER (WHERE CASE WHEN document_type = 'Proposed Rule' THEN in_draft ELSE in_final END) AS mentioning,
       count(*) FILTER (WHERE NOT CASE WHEN document_type = 'Proposed Rule' THEN in_draft ELSE in_final END) AS not_mentioning,
       count(*) AS total,
       (count(*) FILTER (WHERE CASE WHEN document_type = 'Proposed Rule' THEN in_draft ELSE in_final END)) / count(*) AS rate
FROM panel GROUP BY document_type, year
"""

CORPUS_TOTALS_SQL = PANEL_CTES + """
SELECT (SELECT count(DISTINCT documentId) FROM comment_hits) AS comment_hits,
       (SELECT coalesce(sum(w), 0) FROM (SELECT documentId, max(numberOfCommentsReceived) AS w
                                         FROM comment_hits GROUP BY documentId)) AS weighted_comments,
       count(DISTINCT docket_id) AS dockets,
       count(DISTINCT agency) AS agencies,
       count(DISTINCT docket_id) FILTER (WHERE in_draft) AS draft_mention_dockets,
       count(DISTINCT docket_id) FILTER (WHERE in_final) AS final_mention_dockets,
       count(DISTINCT docket_id) FILTER (WHERE in_comments) AS comment_mention_dockets
FROM panel
"""

RESPONSE_RATES_BY_VOLUME_SQL = PANEL_CTES + """
SELECT mention_comments >= 10 AS many_mentions, count(*) FILTER (WHERE NOT added) AS not_added,
       count(*) FILTER (WHERE added) AS added,
       CAST(round_even(100.0 * count(*) FILTER (WHERE added) / count(*), 0) AS BIGINT) AS percent
FROM added GROUP BY ALL
"""

MENTION_RATES_BY_TERM_SQL = PANEL_CTES + """
SELECT document_type,
       CASE WHEN year BETWEEN 1993 AND 1994 THEN 'Clinton 1' WHEN year BETWEEN 1995 AND 2000 THEN 'Clinton 2'
            WHEN year BETWEEN 2001 AND 2004 THEN 'G. W. Bush 1' WHEN year BETWEEN 2005 AND 2008 THEN 'G. W. Bush 2'
            WHEN year BETWEEN 2009 AND 2012 THEN 'Obama 1' WHEN year BETWEEN 2013 AND 2016 THEN 'Obama 2'
            WHEN year BETWEEN 2017 AND 2020 THEN 'Trump' WHEN year BETWEEN 2021 AND 2024 THEN 'Biden' END AS term,
       count(*) FILTER (WHERE CASE WHEN document_type = 'Proposed Rule' THEN in_draft ELSE in_final END) AS mentioning,
       count(*) AS total,
       (count(*) FILTER (WHERE CASE WHEN document_type = 'Proposed Rule' THEN in_draft ELSE in_final END)) / count(*) AS rate
FROM panel GROUP BY ALL
"""

MENTION_SHARES_SQL = PANEL_CTES + """
SELECT agency,
       count(DISTINCT docket_id) FILTER (WHERE document_type = 'Proposed Rule') AS draft_dockets,
       count(DISTINCT docket_id) FILTER (WHERE document_type = 'Proposed Rule' AND in_draft) AS draft_mention_dockets,
       CASE WHEN count(DISTINCT docket_id) FILTER (WHERE document_type = 'Proposed Rule') = 0 THEN NULL
            ELSE (count(DISTINCT docket_id) FILTER (WHERE document_type = 'Proposed Rule' AND in_draft))
                 / count(DISTINCT docket_id) FILTER (WHERE document_type = 'Proposed Rule') END AS draft_mention_share,
       count(DISTINCT docket_id) AS dockets
FROM panel GROUP BY agency
"""

AGENCY_ERA_SHARE_MATRIX_SQL = PANEL_CTES + """
, cells AS (
  SELECT agency, era, (count(DISTINCT docket_id) FILTER (WHERE in_draft)) / count(DISTINCT docket_id) AS share
  FROM panel WHERE document_type = 'Proposed Rule' GROUP BY agency, era
)
SELECT agency,
       max(share) FILTER (WHERE era = 'Clinton') AS clinton, max(share) FILTER (WHERE era = 'G. W. Bush') AS gw_bush,
       max(share) FILTER (WHERE era = 'Obama') AS obama, max(share) FILTER (WHERE era = 'Trump') AS trump,
       max(share) FILTER (WHERE era = 'Biden') AS biden, max(share) FILTER (WHERE era = 'Harris') AS harris
FROM cells GROUP BY agency
"""

MENTION_COUNTS_WIDE_SQL = PANEL_CTES + """
SELECT year, count(*) FILTER (WHERE NOT in_final) AS not_mentioned, count(*) FILTER (WHERE in_final) AS mentioned
FROM panel WHERE document_type = 'Rule' GROUP BY year
"""

MENTION_RATE_CHANGE_SQL = PANEL_CTES + """
, rates AS (
  SELECT document_type, year,
         (count(*) FILTER (WHERE CASE WHEN document_type = 'Proposed Rule' THEN in_draft ELSE in_final END)) / count(*) AS rate
  FROM panel GROUP BY document_type, year
)
SELECT document_type, year, rate,
       rate - lag(rate) OVER (PARTITION BY document_type ORDER BY year) AS change
FROM rates
"""

SALIENT_AGENCIES_SQL = PANEL_CTES + """
SELECT agency, count(*) AS rows, coalesce(sum(comments), 0) AS total_comments,
       coalesce(sum(mention_comments), 0) AS total_mentions
FROM added WHERE agency IS NOT NULL GROUP BY agency
HAVING coalesce(sum(comments), 0) >= 300 AND coalesce(sum(mention_comments), 0) >= 3
"""

DROPPED_MENTIONS_SQL = PANEL_CTES + """
SELECT docket_id, agency, year, in_comments FROM panel
WHERE document_type = 'Rule' AND in_draft AND NOT in_final
"""

DOCKET_TERMS_SQL = PANEL_CTES + """
SELECT docket_id, document_type, year,
       CASE WHEN year BETWEEN 1993 AND 2000 THEN 'Clinton' WHEN year BETWEEN 2001 AND 2008 THEN 'G. W. Bush'
            WHEN year BETWEEN 2009 AND 2016 THEN 'Obama' WHEN year BETWEEN 2017 AND 2020 THEN 'Trump'
            WHEN year BETWEEN 2021 AND 2024 THEN 'Biden' END AS era_by_year,
       CASE WHEN year BETWEEN 1993 AND 2000 THEN 1 WHEN year BETWEEN 2001 AND 2008 THEN 2
            WHEN year BETWEEN 2009 AND 2016 THEN 3 WHEN year BETWEEN 2017 AND 2020 THEN 4
            WHEN year BETWEEN 2021 AND 2024 THEN 5 END AS era_level,
       CASE WHEN year BETWEEN 1993 AND 1994 THEN 'Clinton 1' WHEN year BETWEEN 1995 AND 2000 THEN 'Clinton 2'
            WHEN year BETWEEN 2001 AND 2004 THEN 'G. W. Bush 1' WHEN year BETWEEN 2005 AND 2008 THEN 'G. W. Bush 2'
            WHEN year BETWEEN 2009 AND 2012 THEN 'Obama 1' WHEN year BETWEEN 2013 AND 2016 THEN 'Obama 2'
            WHEN year BETWEEN 2017 AND 2020 THEN 'Trump' WHEN year BETWEEN 2021 AND 2024 THEN 'Biden' END AS term,
       CASE WHEN year BETWEEN 1993 AND 1994 THEN 1 WHEN year BETWEEN 1995 AND 2000 THEN 2
            WHEN year BETWEEN 2001 AND 2004 THEN 3 WHEN year BETWEEN 2005 AND 2008 THEN 4
            WHEN year BETWEEN 2009 AND 2012 THEN 5 WHEN year BETWEEN 2013 AND 2016 THEN 6
            WHEN year BETWEEN 2017 AND 2020 THEN 7 WHEN year BETWEEN 2021 AND 2024 THEN 8 END AS term_level
FROM panel
"""

CLASSIFY_PAIRS_SQL = PANEL_CTES + """
, final_year AS (SELECT docket_id, year AS fy FROM panel WHERE document_type = 'Rule'),
kept AS (
  SELECT p.* FROM panel p LEFT JOIN final_year f USING (docket_id)
  WHERE NOT (p.document_type = 'Proposed Rule' AND coalesce(p.year > f.fy, false))
),
both_stages AS (SELECT docket_id FROM kept GROUP BY docket_id HAVING count(DISTINCT document_type) = 2)
SELECT k.docket_id, k.document_type, k.in_draft, k.in_final, c.changed,
       CASE WHEN k.in_final AND NOT k.in_draft THEN 'added'
            WHEN k.in_draft AND c.changed IS NOT DISTINCT FROM true THEN 'changed'
            WHEN k.in_draft AND c.changed IS NOT DISTINCT FROM false THEN 'unchanged'
            WHEN NOT k.in_draft AND NOT k.in_final THEN 'no text' END AS measure,
       CASE WHEN k.document_type = 'Proposed Rule' THEN k.in_draft ELSE k.in_final END AS addressed
FROM kept k JOIN both_stages USING (docket_id) LEFT JOIN changed c USING (docket_id)
"""

TYPICAL_VALUES_SQL = PANEL_CTES + """
SELECT 'comments' AS variable, count(comments) AS n, median(comments::DOUBLE) AS median,
       CAST(round_even(median(comments::DOUBLE), 0) AS BIGINT) AS median_rounded, avg(comments::DOUBLE) AS mean FROM added
UNION ALL
SELECT 'mention_comments', count(mention_comments), median(mention_comments::DOUBLE),
       CAST(round_even(median(mention_comments::DOUBLE), 0) AS BIGINT), avg(mention_comments::DOUBLE) FROM added
"""

EXAMPLE_DOCKETS_SQL = PANEL_CTES + """
SELECT f.docket_id, f.docket_title, f.comments, f.mention_comments, e.summary AS excerpt
FROM finals f
LEFT JOIN (SELECT docket_id, summary FROM excerpts WHERE document_type = 'Rule' AND summary <> '') e USING (docket_id)
WHERE f.docket_id IN (SELECT docket_id FROM added WHERE added AND in_comments)
"""

MENTION_RATES_PAIRED_SQL = PANEL_CTES + """
, paired AS (
  SELECT docket_id FROM panel GROUP BY docket_id
  HAVING count(*) FILTER (WHERE document_type = 'Proposed Rule') > 0
     AND count(*) FILTER (WHERE document_type = 'Rule') > 0
)
SELECT document_type, year,
       count(*) FILTER (WHERE CASE WHEN document_type = 'Proposed Rule' THEN in_draft ELSE in_final END) AS mentioning,
       count(*) FILTER (WHERE NOT CASE WHEN document_type = 'Proposed Rule' THEN in_draft ELSE in_final END) AS not_mentioning,
       count(*) AS total,
       (count(*) FILTER (WHERE CASE WHEN document_type = 'Proposed Rule' THEN in_draft ELSE in_final END)) / count(*) AS rate
FROM panel WHERE docket_id IN (SELECT docket_id FROM paired) GROUP BY document_type, year
"""

PANEL_WITH_AGENCY_TOTALS_SQL = PANEL_CTES + """
SELECT p.*, pr.final_mention_rows, pr.draft_mention_rows, pr.comment_mentions, pr.final_mention_share
FROM panel p JOIN profile pr ON p.agency IS NOT DISTINCT FROM pr.agency
"""
