"""Reference SQL (DuckDB dialect) for the feed jobs, over views named like the tables."""

from __future__ import annotations

from gramweave.plans.language_sql import TOKEN_RE2

# White space stripped from the ends of names and labels, as an RE2 class.
SPACE_RE2 = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{180E}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{SPACE_RE2}+|{SPACE_RE2}+$', '', 'g')"


CURRENT_CORPUS_SQL = f"""SELECT path, regexp_extract(path, '^[^:/]+://[^/]+/([^/]+)/', 1) AS file_type,
  regexp_replace({_strip("regexp_extract(path, '[^/]*$')")}, '\\.[^.]*$', '') AS name,
  arg_max(generation, generation) AS generation, arg_max(landed_at, generation) AS landed_at,
  arg_max(size_bytes, generation) AS size_bytes, arg_max(content, generation) AS content
FROM dump_files WHERE content IS NOT NULL GROUP BY path"""

DOCUMENT_ID_SQL = f"""SELECT DISTINCT path,
  regexp_replace({_strip("regexp_extract(path, '[^/]*$')")}, '\\.[^.]*$', '') AS doc_id FROM dump_files"""

RELANDED_OBJECTS_SQL = f"""WITH cur AS (SELECT path, generation AS current_generation, content AS cur
                      FROM ({CURRENT_CORPUS_SQL})),
bodies AS (SELECT DISTINCT path, content FROM dump_files WHERE content IS NOT NULL)
SELECT d.path, count(*)::BIGINT AS n_rows, count(DISTINCT d.generation)::BIGINT AS n_versions,
  (SELECT count(*) FROM bodies b WHERE b.path = d.path)::BIGINT AS n_contents,
  min(d.landed_at) AS first_landed, max(d.landed_at) AS last_landed,
  max(c.current_generation) AS current_generation,
  coalesce((SELECT bool_or(length(b.content) < length(c2.cur) AND starts_with(c2.cur, b.content))
            FROM bodies b JOIN cur c2 USING (path) WHERE b.path = d.path), false) AS had_truncated
FROM dump_files d LEFT JOIN cur c USING (path) GROUP BY d.path"""

_NAMES = f"""names AS (SELECT list_name, kind, line_no, {_strip("line")} AS name FROM name_lists
               WHERE {_strip("line")} <> ''),
labels AS (SELECT list_name, line_no, {_strip("line")} AS label FROM label_lists)"""

PAIR_LABELS_SQL = f"""WITH {_NAMES},
last AS (SELECT list_name, name, max(line_no) AS line_no FROM names GROUP BY list_name, name)
SELECT l.list_name, l.name, l.line_no, b.label FROM last l LEFT JOIN labels b USING (list_name, line_no)"""

LIST_ALIGNMENT_SQL = """WITH n AS (SELECT list_name, any_value(kind) AS kind, count(*) AS c FROM name_lists GROUP BY list_name),
b AS (SELECT list_name, count(*) AS c FROM label_lists GROUP BY list_name)
SELECT coalesce(n.list_name, b.list_name) AS list_name, n.kind,
  coalesce(n.c, 0)::BIGINT AS name_lines, coalesce(b.c, 0)::BIGINT AS label_lines,
  greatest(coalesce(n.c, 0) - coalesce(b.c, 0), 0)::BIGINT AS surplus_names,
  greatest(coalesce(b.c, 0) - coalesce(n.c, 0), 0)::BIGINT AS surplus_labels,
  coalesce(n.c, 0) = coalesce(b.c, 0) AS aligned
FROM n FULL JOIN b USING (list_name)"""

_TRAIN_LABELS = f"""{_NAMES},
last AS (SELECT name, count(*) AS n_lines,
                arg_max(list_name, struct_pack(a := list_name, b := line_no)) AS list_name,
                arg_max(line_no, struct_pack(a := list_name, b := line_no)) AS line_no
         FROM names WHERE kind = 'train' GROUP BY name),
named AS (SELECT l.name, l.n_lines, b.label FROM last l LEFT JOIN labels b USING (list_name, line_no))"""

CLASS_PRIORS_SQL = f"""WITH {_TRAIN_LABELS}
SELECT label, count(*)::BIGINT AS n_names, count(*) / sum(count(*)) OVER () AS prior
FROM named WHERE label IS NOT NULL GROUP BY label"""

LABEL_COVERAGE_SQL = f"""WITH {_TRAIN_LABELS},
landed AS (SELECT DISTINCT path FROM dump_files WHERE content IS NOT NULL)
SELECT n.name, n.n_lines::BIGINT AS n_lines, n.label,
  EXISTS (SELECT 1 FROM landed WHERE path = 'gs://corpus-zx41q/bytes/' || n.name || '.bytes') AS has_document
FROM named n"""

_SAVED_RUNS = f"""{_NAMES},
expected AS (SELECT list_name, name, arg_max(label, line_no) AS label
             FROM names LEFT JOIN labels USING (list_name, line_no) GROUP BY list_name, name),
runs AS (SELECT run_id, any_value(list_name) AS list_name, any_value(body) AS body FROM prediction_dumps
         GROUP BY run_id),
entries AS (SELECT run_id, list_name, unnest(map_keys(m)) AS k, unnest(map_values(m)) AS v
            FROM (SELECT run_id, list_name, json_transform(body, '"MAP(VARCHAR, VARCHAR)"') AS m FROM runs))"""

EVALUATE_SAVED_RUNS_SQL = f"""WITH {_SAVED_RUNS}
SELECT r.run_id, r.list_name,
  count(e.k) FILTER (WHERE x.name IS NOT NULL AND e.v IS NOT DISTINCT FROM x.label)::BIGINT AS matches,
  count(e.k)::BIGINT AS total,
  CASE WHEN count(e.k) = 0 THEN NULL ELSE
    (count(e.k) FILTER (WHERE x.name IS NOT NULL AND e.v IS NOT DISTINCT FROM x.label)) / count(e.k) END
    AS accuracy
FROM runs r LEFT JOIN entries e USING (run_id)
LEFT JOIN expected x ON x.list_name = r.list_name AND x.name = e.k
GROUP BY r.run_id, r.list_name"""

SHORT_DOCUMENTS_SQL = f"""WITH {_NAMES},
cur AS ({CURRENT_CORPUS_SQL}),
test AS (SELECT DISTINCT name FROM names WHERE kind = 'test'),
docs AS (SELECT t.name, len(regexp_extract_all(c.content, '{TOKEN_RE2}')) AS k
         FROM test t LEFT JOIN cur c ON c.path = 'gs://corpus-zx41q/bytes/' || t.name || '.bytes')
SELECT name, k::BIGINT AS n_tokens, CASE WHEN k IS NULL THEN 'no_document' ELSE 'too_short' END AS reason
FROM docs WHERE k IS NULL OR k < 2"""

TOP_CONFUSIONS_SQL = f"""WITH {_SAVED_RUNS},
cells AS (SELECT e.run_id, x.label AS expected, e.v AS predicted, count(*) AS n
          FROM entries e LEFT JOIN expected x ON x.list_name = e.list_name AND x.name = e.k
          WHERE x.label IS DISTINCT FROM e.v GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_id
                  ORDER BY n DESC, expected ASC NULLS FIRST, predicted ASC NULLS FIRST) AS rank,
                  n / sum(n) OVER (PARTITION BY run_id) AS share FROM cells)
SELECT run_id, rank::INT AS rank, expected, predicted, n::BIGINT AS n, share FROM ranked WHERE rank <= 5"""
