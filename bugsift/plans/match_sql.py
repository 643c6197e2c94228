"""Reference SQL (DuckDB dialect) for template matching, used by the tests as an oracle."""

from __future__ import annotations

LINE_CTES = """first_summary AS (
  SELECT id, what AS line FROM (
    SELECT id, what, row_number() OVER (PARTITION BY id ORDER BY changed_at, what) AS rn
    FROM bug_history WHERE attribute = 'short_desc' AND what IS NOT NULL
  ) WHERE rn = 1
),
texts AS (
  SELECT 'line' AS source, id, line FROM first_summary
  UNION ALL SELECT 'template', template_id, line FROM templates
),
split_texts AS (
  SELECT source, id,
         CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS words
  FROM texts
),
words AS (
  SELECT source, id, CAST(pos AS INTEGER) AS pos, words[pos + 1] AS word,
         CAST(('0x' || substr(md5(words[pos + 1]), 1, 8)) AS BIGINT) AS hash,
         len(words) AS n_words
  FROM (SELECT source, id, words, unnest(range(len(words))) AS pos FROM split_texts)
),
pairs AS (
  SELECT l.id, t.id AS template_id,
         sum(CAST(l.hash AS HUGEINT) * t.hash) AS dot
  FROM words l JOIN words t ON l.source = 'line' AND t.source = 'template'
                           AND l.n_words = t.n_words AND l.pos = t.pos
  GROUP BY l.id, t.id
),
square_sums AS (
  SELECT source, id, any_value(n_words) AS n_words, sum(CAST(hash AS HUGEINT) * hash) AS sq
  FROM words GROUP BY source, id
),
norms AS (
  SELECT l.id, t.id AS template_id, sqrt(CAST(l.sq + t.sq AS DOUBLE)) AS norm
  FROM square_sums l JOIN square_sums t
    ON l.source = 'line' AND t.source = 'template' AND l.n_words = t.n_words
),
bags AS (
  SELECT source, id, word, count(*) AS c FROM words WHERE word <> '' GROUP BY source, id, word
),
bag_norms AS (SELECT source, id, sum(c * c) AS sq FROM bags GROUP BY source, id),
cosine AS (
  SELECT l.id, t.id AS template_id,
         sqrt(CAST(sum(l.c * t.c) * sum(l.c * t.c) AS DOUBLE) / CAST(ln.sq * tn.sq AS DOUBLE)) AS similarity
  FROM bags l JOIN bags t ON l.source = 'line' AND t.source = 'template' AND l.word = t.word
  JOIN bag_norms ln ON ln.source = 'line' AND ln.id = l.id
  JOIN bag_norms tn ON tn.source = 'template' AND tn.id = t.id
  GROUP BY l.id, t.id, ln.sq, tn.sq
)"""

HASH_LINES_SQL = f"WITH {LINE_CTES} SELECT source, id, pos, word, hash FROM words"

PAIR_PRODUCTS_SQL = f"WITH {LINE_CTES} SELECT id, template_id, CAST(dot AS DECIMAL(38,0)) AS dot FROM pairs"

PAIR_NORMS_SQL = f"WITH {LINE_CTES} SELECT id, template_id, norm FROM norms"

MATCH_TEMPLATES_POSITIONAL_SQL = f"""WITH {LINE_CTES}
SELECT p.id, p.template_id, CASE WHEN n.norm = 0 THEN NULL ELSE CAST(p.dot AS DOUBLE) / n.norm END AS similarity
FROM pairs p JOIN norms n USING (id, template_id)"""

MATCH_TEMPLATES_SQL = f"WITH {LINE_CTES} SELECT id, template_id, similarity FROM cosine WHERE similarity > 0"

BEST_TEMPLATE_SQL = f"""WITH {LINE_CTES}
SELECT id, template_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY similarity DESC, template_id) AS r
  FROM cosine WHERE similarity > 0) WHERE r = 1"""
