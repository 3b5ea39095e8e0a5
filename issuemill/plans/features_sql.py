"""The text feature queries in plain SQL for DuckDB."""

from issuemill.plans.fragments_sql import WHITESPACE_CHARS, stripped


def _clean_text(text: str) -> str:
    # DuckDB lowercases the dotted capital I to a plain 'i'; Unicode maps it to 'i' plus a combining dot.
    lowercased = f"lower(replace(coalesce({text}, ''), chr(304), 'i' || chr(775)))"
    without_links = (
        f"regexp_replace({lowercased}, 'http[^{WHITESPACE_CHARS}]+', ' ', 'g')"
    )
    without_code = f"regexp_replace({without_links}, '(?s)```.*?```', ' code ', 'g')"
    return f"trim(regexp_replace({without_code}, '[^a-z0-9_-]+', ' ', 'g'))"


MODEL_TEXT = f"""
SELECT row_no, {_clean_text('title')} AS clean_title,
       trim(repeat(clean_title || ' ', 3) || left({_clean_text('body')}, 500)) AS text
FROM labeled_issues
"""

TRAINING_ROWS = f"""
SELECT row_no, label, label_code, text
FROM ({MODEL_TEXT}) JOIN labeled_issues USING (row_no)
JOIN (VALUES ('Advanced', 0), ('Beginner', 1), ('Intermediate', 2)) codes(label, label_code)
  ON lower(label) = lower({stripped('difficulty_label')})
WHERE length(text) > 10
"""

_TERMS = f"""
WITH documents AS MATERIALIZED ({TRAINING_ROWS}),
words AS (SELECT row_no, regexp_extract_all(text, '[a-z0-9_]{{2,}}') AS w FROM documents),
counts AS MATERIALIZED (
    SELECT row_no, term, count(*) AS tf
    FROM (SELECT row_no, unnest(w || [w[i] || ' ' || w[i + 1] FOR i IN range(1, len(w))]) AS term FROM words)
    GROUP BY ALL
),
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, term_count, doc_count,
           ln((1 + (SELECT count(*) FROM documents)) / (1 + doc_count)) + 1 AS idf
    FROM (
        SELECT term, sum(tf)::BIGINT AS term_count, count(*) AS doc_count
        FROM counts
        GROUP BY term
        HAVING doc_count >= 3 AND 100 * doc_count <= 95 * (SELECT count(*) FROM documents)
        ORDER BY term_count DESC, term
        LIMIT 15000
    )
),
weights AS (
    SELECT row_no, term, tf, raw / sqrt(sum(raw * raw) OVER (PARTITION BY row_no)) AS weight
    FROM (SELECT *, (1 + ln(tf)) * idf AS raw FROM counts JOIN vocabulary USING (term))
)"""

FIT_VOCABULARY = f"{_TERMS} SELECT * FROM vocabulary"

TFIDF_WEIGHTS = f"{_TERMS} SELECT * FROM weights"

SAME_CLASS_NEIGHBOURS = f"""{_TERMS},
minority AS (SELECT label FROM documents GROUP BY label QUALIFY count(*) < max(count(*)) OVER ()),
entries AS MATERIALIZED (SELECT * FROM weights JOIN documents USING (row_no) SEMI JOIN minority USING (label)),
members AS (SELECT DISTINCT row_no, label FROM entries),
dots AS (
    SELECT a.row_no AS own, b.row_no AS other, sum(a.weight * b.weight) AS dot
    FROM entries a JOIN entries b USING (label, term)
    GROUP BY ALL
)
SELECT row_no, row_number() OVER (PARTITION BY row_no ORDER BY squared_distance, neighbour_row_no)::INT AS position,
       label, neighbour_row_no, squared_distance
FROM (
    SELECT a.row_no, a.label, b.row_no AS neighbour_row_no, abs(round(2 - 2 * coalesce(dot, 0), 6)) AS squared_distance
    FROM members a JOIN members b ON a.label = b.label AND a.row_no <> b.row_no
    LEFT JOIN dots ON own = a.row_no AND other = b.row_no
)
QUALIFY position <= 5
"""
