"""The corpus queries in plain SQL for DuckDB."""

from issuemill.operators.cleaning import (
    BOT_BODY_PHRASES,
    BOT_TITLE_PHRASES,
    UPTIME_TITLE_PHRASES,
)
from issuemill.operators.harvest import APPROACHABLE_TAGS, TIER_TAGS
from issuemill.plans.fragments_sql import (
    TIERS,
    count_code_fences,
    in_year_range,
    parse_timestamp,
    parse_integer,
    normalize_text,
    scalar,
    stripped,
    valid_json,
)

_ITEMS = f"""(
    WITH pages AS (
        SELECT * EXCLUDE (body),
               CASE endpoint WHEN 'search' THEN json_extract({valid_json('body')}, '$.items[*]')
                             WHEN 'repo' THEN json_extract({valid_json('body')}, '$[*]') END AS items
        FROM api_pages
        WHERE http_status = 200
    )
    SELECT page_id, item_no::INT AS item_no, crawl, endpoint, tag,
           {stripped(scalar('item', 'title'))} AS title, {stripped(scalar('item', 'body'))} AS body,
           json_extract_string(item, '$.labels[*].name') AS names,
           coalesce(array_to_string(names, ','), '') AS labels,
           coalesce(CASE WHEN endpoint = 'repo' THEN p.repo_name
                         ELSE regexp_extract(rtrim({scalar('item', 'repository_url')}, '/'), '([^/]*/)?[^/]*$') END,
                    '') AS repo_name,
           {parse_integer(scalar('item', 'number'))} AS issue_number, coalesce({scalar('item', 'html_url')}, '') AS url,
           {parse_timestamp(scalar('item', 'created_at'))} AS created_at,
           coalesce(list_contains(json_keys(item), 'pull_request'), false) AS is_pull_request
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS item_no FROM pages) p
)"""

_LISTED_TAGS = [(tag, tier) for tier, tags in TIER_TAGS.items() for tag in tags]
_TAGS = f"(VALUES {', '.join(str((*row, n)) for n, row in enumerate(_LISTED_TAGS))}) tags(listed, tier, precedence)"

FLATTEN_API_PAGES = f"SELECT * EXCLUDE (names) FROM {_ITEMS}"

LABEL_BY_TAGS = f"""
SELECT url, arg_min(tier, precedence) AS difficulty_label, arg_min(listed, precedence) AS matched_tag,
       count(DISTINCT tier)::INT AS tier_count
FROM (SELECT *, unnest(names) AS name FROM {_ITEMS}) JOIN {_TAGS} ON listed = lower(name)
WHERE url <> '' AND NOT is_pull_request AND {in_year_range('created_at', 2022, 2024)}
GROUP BY url
"""

HARVEST_CORPUS = f"""
SELECT title, body, labels, repo_name, issue_number, tier AS difficulty_label, url
FROM {_ITEMS} JOIN {_TAGS} ON listed = lower(tag)
WHERE crawl = 'first' AND endpoint = 'search' AND title <> '' AND length(body) >= 100
QUALIFY row_number() OVER (PARTITION BY url ORDER BY precedence, page_id, item_no) = 1
"""

_IS_ADVANCED = f"""
endpoint = 'repo' AND NOT is_pull_request AND NOT list_has_any([lower(n) FOR n IN names], {list(APPROACHABLE_TAGS)})
"""

LABEL_BY_REPO = f"""
SELECT title, body, labels, repo_name, issue_number, 'advanced' AS difficulty_label, url
FROM {_ITEMS}
WHERE url <> '' AND title <> '' AND length(body) >= 100 AND {_IS_ADVANCED}
QUALIFY row_number() OVER (PARTITION BY url ORDER BY page_id, item_no) = 1
"""

TOP_UP_CORPUS = f"""
SELECT title, body, labels, repo_name, issue_number,
       CASE endpoint WHEN 'search' THEN 'intermediate' ELSE 'advanced' END AS difficulty_label, url
FROM {_ITEMS}
WHERE crawl = 'top_up' AND url <> '' AND title <> '' AND length(body) >= 100
  AND (endpoint = 'search' OR {_IS_ADVANCED})
  AND url NOT IN (SELECT {stripped('s.url')} FROM labeled_issues s)
  AND url NOT IN (SELECT coalesce(s.url, '') FROM labeled_issues s)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY endpoint = 'repo', page_id, item_no) = 1
"""

HARVEST_SUMMARY = f"""
SELECT *, existing_urls + added AS new_total, existing_urls + added >= 50000 AS target_reached
FROM (
    SELECT CASE grouping(difficulty_label, repo_name) WHEN 0 THEN 'repo' WHEN 1 THEN 'tier' ELSE 'total' END AS level,
           difficulty_label, repo_name, count(*) AS added
    FROM ({TOP_UP_CORPUS})
    GROUP BY ROLLUP (difficulty_label, repo_name)
) LEFT JOIN (
    SELECT 'total' AS level, count(DISTINCT nullif({stripped('url')}, '')) AS existing_urls FROM labeled_issues
) USING (level)
"""


def _contains_any(column: str, phrases: tuple[str, ...]) -> str:
    return " OR ".join(
        f"contains(lower(coalesce({column}, '')), '{phrase}')" for phrase in phrases
    )


FLAG_CORPUS_NOISE = rf"""
SELECT row_no, {_contains_any('title', BOT_TITLE_PHRASES)} AS bot_title,
       {_contains_any('title', UPTIME_TITLE_PHRASES)} AS uptime_title, {_contains_any('body', BOT_BODY_PHRASES)} AS bot_body,
       coalesce(10 * length(regexp_replace(title, '[\x00-\x7f]', '', 'g')) > 3 * length(title), false)
           AS non_ascii_title
FROM labeled_issues
"""

_SCREENED_CORPUS = f"""(
    SELECT * EXCLUDE (failed),
           coalesce(failed, CASE WHEN row_number() OVER (PARTITION BY failed, coalesce(url, '') ORDER BY row_no) > 1
                                 THEN 7 END) AS charged_to
    FROM (
        SELECT l.*, CASE WHEN length({stripped('title')}) < 10 OR length({stripped('body')}) < 150 THEN 1
                         WHEN lower(coalesce(difficulty_label, '')) NOT IN {TIERS} THEN 2
                         WHEN bot_title THEN 3 WHEN uptime_title THEN 4 WHEN bot_body THEN 5
                         WHEN non_ascii_title THEN 6 END AS failed
        FROM labeled_issues l JOIN ({FLAG_CORPUS_NOISE}) USING (row_no)
    )
)"""

CLEAN_CORPUS = (
    f"SELECT * EXCLUDE (charged_to) FROM {_SCREENED_CORPUS} WHERE charged_to IS NULL"
)

CLEANING_FUNNEL = f"""
WITH charged AS MATERIALIZED {_SCREENED_CORPUS}
SELECT stage_no, stage, (SELECT count(*) FROM charged WHERE charged_to = stage_no) AS rows_removed,
       (SELECT count(*) FROM charged WHERE coalesce(charged_to, 8) > stage_no) AS rows_left
FROM (VALUES (0, 'input'), (1, 'length'), (2, 'label'), (3, 'bot_title'), (4, 'uptime_title'), (5, 'bot_body'),
             (6, 'non_ascii_title'), (7, 'duplicate_url')) stages(stage_no, stage)
"""

LABEL_DISTRIBUTION = f"""
SELECT *, (100 * label_rows / sum(label_rows) OVER (PARTITION BY stage))::DOUBLE AS percent,
       row_number() OVER (PARTITION BY stage ORDER BY label_rows DESC, label)::INT AS position
FROM (
    SELECT stage, coalesce(nullif(lower(difficulty_label), ''), 'missing') AS label, count(*) AS label_rows
    FROM (SELECT 'raw' AS stage, * FROM labeled_issues UNION ALL SELECT 'clean', * FROM ({CLEAN_CORPUS}))
    GROUP BY ALL
)
"""

TEXT_FEATURES = rf"""
SELECT *, length(title) AS title_char_count, length(description) AS description_char_count,
       {count_code_fences('description')} // 2 AS code_block_count,
       len(regexp_extract_all(description, '#\p{{Nd}}')) AS linked_issue_count
FROM (
    SELECT row_no, {normalize_text('title')} AS title, left({normalize_text('body')}, 10000) AS description
    FROM labeled_issues
)
"""

CORPUS_CSV_ROUND_TRIP = """
SELECT row_no, nullif(title, '') AS title, nullif(body, '') AS body, nullif(labels, '') AS labels,
       nullif(repo_name, '') AS repo_name, issue_number, nullif(difficulty_label, '') AS difficulty_label,
       nullif(url, '') AS url
FROM labeled_issues
"""
