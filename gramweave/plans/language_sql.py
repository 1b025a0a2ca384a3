"""Reference SQL (DuckDB dialect) for the language jobs, over a ``documents`` view.

The SQL states the classifier in its direct, dense form: every test gram
occurrence is paired with every class and looked up in the model, then the
sums are ranked. The Spark jobs compute the same numbers in the sparse form,
so comparing the two checks that rewrite.
"""

from __future__ import annotations

# A token: a run of characters outside Unicode white space, U+001C..U+001F
# and U+180E, written as an RE2 class.
TOKEN_RE2 = (
    r"[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{180E}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)


def _tokens(text: str) -> str:
    return f"coalesce(regexp_extract_all({text}, '{TOKEN_RE2}'), [])"


def _grams(toks: str, n: int) -> str:
    """n-grams of a token list column (computed once per row, not per window)."""
    if n == 1:
        return toks
    return (
        f"list_transform(range(1, greatest(len({toks}) - {n} + 2, 1)), "
        f"lambda i: array_to_string({toks}[i:i + {n - 1}], ' '))"
    )


def _model(n: int, alpha: float, vsize: float) -> str:
    return f"""
train AS (SELECT doc_id, lang AS label, text FROM documents WHERE doc_id % 5 <> 0 AND lang IS NOT NULL),
occ AS (SELECT label, unnest({_grams("toks", n)}) AS gram
        FROM (SELECT label, {_tokens("text")} AS toks FROM train)),
tf AS (SELECT label, gram, count(*) AS tf FROM occ GROUP BY label, gram),
total AS (SELECT sum(tf) AS n_occ FROM tf),
dfs AS (SELECT gram, count(*) AS df FROM tf GROUP BY gram),
w AS (SELECT tf.label, tf.gram, tf.tf, dfs.df, tf.tf * ln(total.n_occ / dfs.df) AS weight
      FROM tf JOIN dfs USING (gram) CROSS JOIN total),
tot AS (SELECT label, count(*) AS n_grams, sum(tf) AS total_tf, sum(weight) AS t FROM w GROUP BY label),
model AS (SELECT w.label, w.gram, ln((w.weight + {alpha}) / (tot.t + {alpha} * {vsize})) AS loglik
          FROM w JOIN tot USING (label)),
priors AS (SELECT label, count(*) AS n_docs, count(*) / sum(count(*)) OVER () AS prior
           FROM train GROUP BY label),
classes AS (SELECT p.label, p.n_docs, p.prior, coalesce(t.n_grams, 0) AS n_grams,
                   coalesce(t.total_tf, 0) AS total_tf, coalesce(t.t, 0.0) AS total_weight,
                   ln({alpha} / (coalesce(t.t, 0.0) + {alpha} * {vsize})) AS unseen
            FROM priors p LEFT JOIN tot t USING (label))"""


def held_out_prediction_sql(n: int = 1, alpha: float = 1.0, log_prior: bool = False) -> str:
    """Prediction per held-out document (doc_id % 5 = 0) with at least n tokens."""
    vsize = float(256**n)
    prior = "ln(c.prior)" if log_prior else "c.prior"
    return f"""WITH {_model(n, alpha, vsize)},
test AS (SELECT doc_id, text FROM documents WHERE doc_id % 5 = 0),
tocc AS (SELECT doc_id, unnest({_grams("toks", n)}) AS gram
         FROM (SELECT doc_id, {_tokens("text")} AS toks FROM test)),
scores AS (
  SELECT o.doc_id, c.label, {prior} + sum(coalesce(m.loglik, c.unseen)) AS score
  FROM tocc o CROSS JOIN (SELECT * FROM classes WHERE n_grams > 0) c
  LEFT JOIN model m ON m.label = c.label AND m.gram = o.gram
  GROUP BY o.doc_id, c.label, c.prior),
ranked AS (SELECT doc_id, label, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, label) AS r
           FROM scores)
SELECT doc_id, label AS prediction FROM ranked WHERE r = 1"""


PREDICT_LANG_SQL = held_out_prediction_sql(1)
PREDICT_LANG_BIGRAM_SQL = held_out_prediction_sql(2)
PREDICT_LANG_TRIGRAM_SQL = held_out_prediction_sql(3)
PREDICT_LOG_PRIOR_SQL = held_out_prediction_sql(1, log_prior=True)

FIT_SUMMARY_SQL = f"""WITH {_model(1, 1.0, 256.0)}
SELECT label, n_docs, prior, n_grams, total_tf, total_weight, unseen AS unseen_loglik FROM classes"""

ACCURACY_SQL = f"""WITH pred AS ({PREDICT_LANG_SQL})
SELECT count(*) FILTER (WHERE p.prediction = d.lang)::BIGINT AS matches, count(*)::BIGINT AS total,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE p.prediction = d.lang)) / count(*) END AS accuracy
FROM pred p LEFT JOIN documents d USING (doc_id)"""

COUNT_MATCHES_SQL = f"""WITH pred AS ({PREDICT_LANG_SQL})
SELECT count(*) FILTER (WHERE p.prediction = d.lang)::BIGINT AS matches
FROM pred p LEFT JOIN documents d USING (doc_id)"""

IDF_BY_CLASS_SQL = f"""WITH {_model(1, 1.0, 256.0)}
SELECT gram, df, ln(total.n_occ / df) AS idf FROM dfs CROSS JOIN total"""

IDF_BY_DOCUMENT_SQL = f"""WITH occ AS (SELECT DISTINCT doc_id, unnest({_tokens("text")}) AS gram FROM documents),
n AS (SELECT count(*) AS n FROM documents)
SELECT gram, count(*)::BIGINT AS df, ln(max(n.n) / count(*)) AS idf FROM occ CROSS JOIN n GROUP BY gram"""

TERM_FREQUENCIES_SQL = f"""SELECT doc_id, gram, count(*)::BIGINT AS tf
FROM (SELECT doc_id, unnest({_tokens("text")}) AS gram FROM documents) GROUP BY doc_id, gram"""

TRAINING_SIZE_SQL = f"""SELECT 1::BIGINT AS n, coalesce(sum(len({_tokens("text")})), 0)::BIGINT AS n_occurrences
FROM documents WHERE doc_id % 5 <> 0 AND lang IS NOT NULL"""

TOKENIZE_SQL = f"""SELECT doc_id, (ordinality - 1)::BIGINT AS pos, token
FROM documents, unnest({_tokens("text")}) WITH ORDINALITY AS t(token, ordinality)"""
