"""Reference SQL (DuckDB dialect) for the hand-coded comment jobs, used by tests."""

from uptake.plans.panel_sql import PANEL_CTES


def _fill(c: str) -> str:
    after = f"first_value({c} IGNORE NULLS) OVER (PARTITION BY coalition ORDER BY seq ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    before = f"last_value({c} IGNORE NULLS) OVER (PARTITION BY coalition ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN coalition IS NULL THEN {c} ELSE coalesce({after}, {before}) END AS {c}"


# Appended to PANEL_CTES: filled and parsed coded comments, adopting dockets.
CODED_CTES = f"""
, filled AS (
  SELECT seq, document_id, docket_id, agency, posted_date, organization, org_type, coalition,
         {_fill('coalition_type')}, coalition_size, position,
         {_fill('success')}, {_fill('success1')}, {_fill('success2')}, {_fill('success3')},
         comment_type, campaign_, business
  FROM coded_comments
),
prepared AS (
  SELECT seq, document_id, docket_id, agency, organization, org_type, coalition, coalition_type, coalition_size,
         position, success,
         TRY_CAST(trim(success1) AS DOUBLE) AS success1, TRY_CAST(trim(success2) AS DOUBLE) AS success2,
         TRY_CAST(trim(success3) AS DOUBLE) AS success3,
         CASE WHEN posted_date < DATE '2001-01-20' THEN 'Clinton'
              WHEN posted_date < DATE '2009-01-20' THEN 'G. W. Bush'
              WHEN posted_date < DATE '2017-01-17' THEN 'Obama'
              WHEN posted_date < DATE '2021-01-17' THEN 'Trump'
              WHEN posted_date < DATE '2025-01-17' THEN 'Biden'
              WHEN posted_date IS NOT NULL THEN 'Harris' END AS era,
         contains(lower(org_type), 'ej') AS focal,
         document_id IN (SELECT documentId FROM comment_hits) AS mentions_phrase,
         comment_type, campaign_, business
  FROM filled
),
adopting AS (
  SELECT docket_id FROM (
    SELECT docket_id FROM added WHERE added UNION SELECT docket_id FROM changed WHERE changed
  ) WHERE docket_id IN (SELECT docket_id FROM comment_keys)
),
final_agencies AS (
  SELECT DISTINCT agencyId AS agency FROM doc_hits WHERE documentType = 'Rule' AND agencyId IS NOT NULL
)
"""

PREPARE_CODED_COMMENTS_SQL = PANEL_CTES + CODED_CTES + "SELECT * FROM prepared"

SUCCESS_SCORES_LONG_SQL = PANEL_CTES + CODED_CTES + """
SELECT seq, document_id, coalition, score, value FROM (
  SELECT seq, document_id, coalition, 'success' AS score, success AS value FROM prepared
  UNION ALL SELECT seq, document_id, coalition, 'success1', success1 FROM prepared
  UNION ALL SELECT seq, document_id, coalition, 'success2', success2 FROM prepared
  UNION ALL SELECT seq, document_id, coalition, 'success3', success3 FROM prepared
) WHERE value IS NOT NULL
"""

SUCCESS_RATES_BY_TAG_SQL = PANEL_CTES + CODED_CTES + """
, tags AS (SELECT unnest(string_split(org_type, ';')) AS tag, * FROM prepared WHERE org_type IS NOT NULL),
overall AS (
  SELECT tag, count(*) AS n, round_even((count(*) FILTER (WHERE success > 1)) / count(*), 2) AS winrate
  FROM tags GROUP BY tag
),
phrase AS (
  SELECT tag, count(*) AS n_phrase,
         round_even((count(*) FILTER (WHERE success > 1)) / count(*), 2) AS winrate_phrase
  FROM tags WHERE mentions_phrase GROUP BY tag HAVING count(*) > 2
)
SELECT o.tag,
  CASE o.tag WHEN 'corp group' THEN 'Trade Association' WHEN 'corp' THEN 'Business'
             WHEN 'professional' THEN 'Professional Assn.' WHEN 'ngo' THEN 'NGO' WHEN 'ej' THEN 'Frontline EJ'
             ELSE (SELECT string_agg(upper(left(w, 1)) || lower(substr(w, 2)), ' ')
                   FROM (SELECT unnest(string_split(o.tag, ' ')) AS w)) END AS label,
  o.n, o.winrate, p.n_phrase, p.winrate_phrase
FROM overall o LEFT JOIN phrase p USING (tag)
WHERE o.tag IN ('ej', 'ngo', 'corp', 'corp group', 'state', 'other federal agency', 'pressure group',
  'professional', 'tribe', 'university', 'religious', 'environmental group', 'credit union', 'law firm',
  'finance', 'city', 'union')
"""

SUCCESS_SHARES_SQL = PANEL_CTES + CODED_CTES + """
, rows AS (
  SELECT era, focal, CASE WHEN success > 0 THEN 'Success' ELSE 'Failure' END AS outcome FROM prepared
  WHERE era <> 'G. W. Bush' AND success IS NOT NULL AND era IS NOT NULL AND coalition_type IS NOT NULL
    AND focal IS NOT NULL
)
SELECT era, focal, outcome, count(*) AS nn, any_value(n) AS n, count(*) / any_value(n) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY era, focal) AS n FROM rows)
GROUP BY era, focal, outcome
"""

LINK_CODED_OUTCOMES_SQL = PANEL_CTES + CODED_CTES + """
SELECT p.seq, p.docket_id, p.success, coalesce(m.draft_hit, false) AS in_draft, a.added, c.changed,
       CASE WHEN a.added IS NOT DISTINCT FROM true OR c.changed IS NOT DISTINCT FROM true THEN true
            WHEN a.added IS NOT DISTINCT FROM false OR c.changed IS NOT DISTINCT FROM false THEN false END AS adopted
FROM prepared p
LEFT JOIN mentions m ON m.docket_id = p.docket_id
LEFT JOIN added a ON a.docket_id = p.docket_id
LEFT JOIN changed c ON c.docket_id = p.docket_id
"""

FRAME_ADOPTION_SQL = PANEL_CTES + CODED_CTES + """
SELECT docket_id IN (SELECT docket_id FROM adopting) AS framed, coalition_type,
       CASE WHEN coalition_success > 0 THEN 'Win' ELSE 'Loss' END AS outcome, count(*) AS n
FROM coalitions_coded
WHERE coalition_success IS NOT NULL AND agency IN (SELECT agency FROM final_agencies)
GROUP BY ALL
"""

ADOPTING_DOCKETS_SQL = PANEL_CTES + CODED_CTES + """
SELECT a.docket_id, p.agency, p.agency IN (SELECT agency FROM final_agencies) AS agency_mentions_final
FROM adopting a
LEFT JOIN (SELECT docket_id, coalesce(min(agency) FILTER (WHERE document_type = 'Rule'), min(agency)) AS agency
           FROM panel GROUP BY docket_id) p USING (docket_id)
"""
