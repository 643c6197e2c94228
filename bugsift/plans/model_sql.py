"""Reference SQL (DuckDB dialect) for scoring, coordinates, clusters and the classifier.

Used by the tests as an oracle. Fitted models are replaced by fixed stand-ins:
topic terms are the V div 5 terms with the largest summed score, and the
cluster centres are the first 25 distinct report points by ascending id.
"""

from __future__ import annotations

from bugsift.plans.text_sql import CORPUS_CTES

SCORE_CTES = CORPUS_CTES + """,
tf AS (SELECT id, term, count(*) AS tf FROM corpus_tokens GROUP BY id, term),
rules AS (
  SELECT t.id, t.term, t.tf,
         t.tf > 3 AS repeated,
         length(t.term) > 7 AS long,
         coalesce(list_contains(string_split(a.short_desc, ' '), t.term), false) AS problem,
         coalesce(list_contains(string_split(a.resolution, ' '), t.term), false) AS solution
  FROM tf t LEFT JOIN attached a USING (id)
),
scores AS (
  SELECT id, term,
         CAST((CASE WHEN repeated THEN 10 ELSE 0 END) + (CASE WHEN long THEN 100 ELSE 0 END)
              + (CASE WHEN problem THEN 1000 ELSE 0 END) + (CASE WHEN solution THEN 10000 ELSE 0 END) AS DOUBLE) AS score
  FROM rules
),
priority AS (
  SELECT id, CASE WHEN priority IN ('P1', 'P2', 'P3') THEN 100.0 ELSE 0.0 END::DOUBLE AS score FROM attached
),
severity AS (
  SELECT id, CASE WHEN severity IN ('major', 'critical', 'enhancement') THEN 100.0 ELSE 0.0 END::DOUBLE AS score
  FROM attached
),
codes AS (
  SELECT attribute, what, CAST(row_number() OVER (PARTITION BY attribute ORDER BY what) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT attribute, what FROM bug_history
        WHERE attribute IN ('product', 'component', 'op_sys', 'version') AND what IS NOT NULL)
),
stacked AS (
  SELECT id, 'product' AS attribute, product AS what FROM attached WHERE product IS NOT NULL
  UNION ALL SELECT id, 'component', component FROM attached WHERE component IS NOT NULL
  UNION ALL SELECT id, 'op_sys', op_sys FROM attached WHERE op_sys IS NOT NULL
  UNION ALL SELECT id, 'version', version FROM attached WHERE version IS NOT NULL
),
encoded AS (SELECT s.id, s.attribute, s.what, c.code FROM stacked s JOIN codes c USING (attribute, what)),
given AS (
  SELECT a.id, CAST(coalesce(sum(e.code), 0) AS DOUBLE) AS x FROM attached a LEFT JOIN encoded e USING (id) GROUP BY a.id
),
doc_freq AS (SELECT term, count(DISTINCT id) AS df FROM corpus_tokens GROUP BY term),
frequent AS (SELECT term, df FROM doc_freq WHERE df >= ceil(0.25 * (SELECT count(*) FROM corpus))),
score_sums AS (SELECT term, sum(score) AS s FROM scores GROUP BY term),
topic_terms AS (
  SELECT term FROM (SELECT term, row_number() OVER (ORDER BY s DESC, term) AS r FROM score_sums)
  WHERE r <= (SELECT count(*) // 5 FROM counts)
),
evidence AS (
  SELECT c.id,
         CAST(coalesce(sum((CASE WHEN t.term IN (SELECT term FROM topic_terms) THEN 10 ELSE 0 END)
                         + (CASE WHEN t.term IN (SELECT term FROM frequent) THEN 10 ELSE 0 END)), 0) AS DOUBLE) AS score
  FROM corpus c LEFT JOIN corpus_tokens t USING (id) GROUP BY c.id
),
computed AS (
  SELECT a.id, CAST(p.score + s.score + coalesce(e.score, 0) AS DOUBLE) AS y
  FROM attached a JOIN priority p USING (id) JOIN severity s USING (id) LEFT JOIN evidence e USING (id)
),
points AS (SELECT g.id, g.x, c.y FROM given g JOIN computed c USING (id)),
centres AS (
  SELECT CAST(row_number() OVER (ORDER BY first_id) - 1 AS INTEGER) AS c, x AS cx, y AS cy
  FROM (SELECT x, y, min(id) AS first_id FROM points GROUP BY x, y ORDER BY first_id LIMIT 25)
),
distances AS (
  SELECT p.id, p.x, p.y, c.c, (p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy) AS d
  FROM points p CROSS JOIN centres c
),
assigned AS (
  SELECT id, x, y, c AS cluster, d FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY d, c) AS r FROM distances) WHERE r = 1
)"""

CLASSIFIER_CTES = SCORE_CTES + """,
labels AS (SELECT id, cluster FROM assigned),
train AS (SELECT * FROM labels WHERE id % 5 <> 0),
test AS (SELECT * FROM labels WHERE id % 5 = 0),
train_tf AS (SELECT t.id, t.term, t.tf, l.cluster FROM tf t JOIN train l USING (id)),
vocab_w AS (SELECT DISTINCT term FROM train_tf),
classes AS (SELECT cluster, count(*) AS n_c FROM train GROUP BY cluster),
class_priors AS (
  SELECT cluster, ln((n_c + 1.0) / ((SELECT count(*) FROM train) + (SELECT count(*) FROM classes))) AS log_prior
  FROM classes
),
kct AS (SELECT cluster, term, sum(tf) AS k FROM train_tf GROUP BY cluster, term),
kc AS (SELECT cluster, sum(k) AS total FROM kct GROUP BY cluster),
nb_model AS (
  SELECT c.cluster, w.term, c.log_prior,
         ln((coalesce(k.k, 0) + 1.0) / (coalesce(kc.total, 0) + (SELECT count(*) FROM vocab_w))) AS log_likelihood
  FROM class_priors c CROSS JOIN vocab_w w
  LEFT JOIN kct k ON k.cluster = c.cluster AND k.term = w.term
  LEFT JOIN kc ON kc.cluster = c.cluster
),
test_tf AS (SELECT t.id, t.term, t.tf FROM tf t JOIN test USING (id)),
nb_scores AS (
  SELECT t.id, c.cluster, c.log_prior + coalesce(sum(x.tf * m.log_likelihood), 0) AS score
  FROM test t CROSS JOIN class_priors c
  LEFT JOIN test_tf x ON x.id = t.id
  LEFT JOIN nb_model m ON m.cluster = c.cluster AND m.term = x.term
  GROUP BY t.id, c.cluster, c.log_prior
),
predictions AS (
  SELECT id, label, prediction FROM (
    SELECT s.id, CAST(t.cluster AS INTEGER) AS label, CAST(s.cluster AS INTEGER) AS prediction,
           row_number() OVER (PARTITION BY s.id ORDER BY s.score DESC, s.cluster) AS r
    FROM nb_scores s JOIN test t USING (id)) WHERE r = 1
),
assignees AS (SELECT id, what AS assignee FROM first_values WHERE attribute = 'assigned_to'),
cluster_assignee AS (
  SELECT cluster, assignee FROM (
    SELECT l.cluster, a.assignee,
           row_number() OVER (PARTITION BY l.cluster ORDER BY count(*) DESC, a.assignee) AS r
    FROM train l JOIN assignees a USING (id) GROUP BY l.cluster, a.assignee) WHERE r = 1
)"""

TERM_RULES_SQL = f"WITH {SCORE_CTES} SELECT id, term, tf, repeated, long, problem, solution FROM rules"

TERM_SCORES_SQL = f"WITH {SCORE_CTES} SELECT id, term, score FROM scores"

DOCUMENT_VECTORS_SQL = f"""WITH {SCORE_CTES}
SELECT s.id, CAST((SELECT count(*) FROM counts) AS INTEGER) AS size,
       list(v.term_id ORDER BY v.term_id) AS indices, list(s.score ORDER BY v.term_id) AS "values"
FROM scores s JOIN vocabulary v USING (term) WHERE s.score <> 0 GROUP BY s.id"""

PRIORITY_SCORE_SQL = f"WITH {SCORE_CTES} SELECT id, score FROM priority"

SEVERITY_SCORE_SQL = f"WITH {SCORE_CTES} SELECT id, score FROM severity"

CATEGORY_CODES_SQL = f"WITH {SCORE_CTES} SELECT attribute, what, code FROM codes"

ENCODE_CATEGORIES_SQL = f"WITH {SCORE_CTES} SELECT id, attribute, what, code FROM encoded"

GIVEN_VALUE_SQL = f"WITH {SCORE_CTES} SELECT id, x FROM given"

LDA_PRIORS_SQL = f"""WITH {SCORE_CTES}
SELECT CAST(5 AS INTEGER) AS k, CAST(50.0 / 5 + 1 AS DOUBLE) AS alpha,
       CASE WHEN n > 0 THEN CAST(200.0 / n + 1 AS DOUBLE) END AS beta
FROM (SELECT count(*) AS n FROM counts)"""

FREQUENT_TERMS_SQL = f"WITH {SCORE_CTES} SELECT term, df FROM frequent"

KEEP_FREQUENT_TERMS_SQL = f"""WITH {SCORE_CTES}
SELECT id, CAST(pos AS INTEGER) AS pos, term FROM corpus_tokens WHERE term IN (SELECT term FROM frequent)"""

KEEP_TOPIC_TERMS_SQL = f"""WITH {SCORE_CTES}
SELECT id, CAST(pos AS INTEGER) AS pos, term FROM corpus_tokens WHERE term IN (SELECT term FROM topic_terms)"""

TERM_EVIDENCE_SQL = f"WITH {SCORE_CTES} SELECT id, score FROM evidence"

COMPUTED_VALUE_SQL = f"WITH {SCORE_CTES} SELECT id, y FROM computed"

REPORT_POINTS_SQL = f"WITH {SCORE_CTES} SELECT id, x, y FROM points"

ASSIGN_CLUSTERS_SQL = f"WITH {SCORE_CTES} SELECT id, x, y, cluster FROM assigned"

CLUSTER_COST_SQL = f"""WITH {SCORE_CTES}
SELECT CAST(coalesce(sum(d), 0) AS DOUBLE) AS cost, count(*) AS n_points,
       CAST((SELECT count(*) FROM centres) AS INTEGER) AS k
FROM assigned"""

CLUSTER_MEMBERS_SQL = f"""WITH {SCORE_CTES}
SELECT cluster, list_sort(list_distinct(list(id))) AS ids, count(DISTINCT id) AS size FROM assigned GROUP BY cluster"""

CLUSTER_REPORT_SQL = f"""WITH {SCORE_CTES}
SELECT cluster, id, x, y FROM assigned
WHERE cluster IN (SELECT cluster FROM assigned GROUP BY cluster HAVING count(*) > 1)"""

CLUSTER_PROFILE_SQL = f"""WITH {SCORE_CTES},
members AS (SELECT cluster, id, count(*) OVER (PARTITION BY cluster) AS n_reports FROM assigned),
traits AS (
  SELECT id, attribute, what AS value FROM first_values
  WHERE attribute IN ('assigned_to', 'product', 'component', 'op_sys', 'version', 'priority', 'severity')
  UNION ALL SELECT DISTINCT id, 'term', term FROM corpus_tokens)
SELECT cluster, attribute, value, count(*) AS n, n_reports
FROM members JOIN traits USING (id) WHERE n_reports > 1 GROUP BY cluster, attribute, value, n_reports"""

TRAIN_CLASSIFIER_SQL = f"""WITH {CLASSIFIER_CTES}
SELECT CAST(cluster AS INTEGER) AS cluster, term, log_prior, log_likelihood FROM nb_model"""

PREDICT_CLUSTER_SQL = f"WITH {CLASSIFIER_CTES} SELECT id, label, prediction FROM predictions"

CLASSIFIER_ACCURACY_SQL = f"""WITH {CLASSIFIER_CTES}
SELECT count(*) AS n_test, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy FROM predictions"""

SUGGEST_ASSIGNEE_SQL = f"""WITH {CLASSIFIER_CTES}
SELECT p.id, p.prediction AS cluster, ca.assignee
FROM predictions p LEFT JOIN cluster_assignee ca ON ca.cluster = p.prediction"""
