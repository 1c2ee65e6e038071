"""Brute-force DuckDB SQL reference implementations for some of the corpus queries."""

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# Find the smallest id reachable from each node. Expects links(a, b) to contain each edge in both directions.
_CONNECTED_COMPONENTS_SQL = """
reach(a, b) AS (SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a),
components AS (SELECT a, min(b) AS smallest FROM reach GROUP BY a)"""

# Water-filling allocation: derive a candidate level per source from the caps and remaining weight, then take the max.
SOURCE_TARGETS_SQL = f"""
WITH sized AS (SELECT doc_id, source, len({_WORDS_SQL.format(text="text")}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source),
levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER so_far - source_size))
        / (sum(weight) OVER () - sum(weight) OVER so_far + weight) AS level
    FROM sources WINDOW so_far AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING))
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

COSINE_GROUPS_SQL = f"""
WITH RECURSIVE vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM vectors x JOIN vectors y ON x.vec_id != y.vec_id
    WHERE list_cosine_similarity(x.v, y.v) >= 0.9),
{_CONNECTED_COMPONENTS_SQL}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.a = vec_id) AS n_links,
    coalesce(smallest, vec_id) AS component_id, coalesce(smallest, vec_id) = vec_id AS kept
FROM embeddings LEFT JOIN components ON vec_id = components.a
"""

JACCARD_GROUPS_SQL = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {_WORDS_SQL.format(text=_LOWERCASE_SQL)} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM worded),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER doc, lead(word, 2) OVER doc,
        lead(word, 3) OVER doc, lead(word, 4) OVER doc) AS shingle
    FROM words WINDOW doc AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 4, 1)),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common FROM shingles x JOIN shingles y USING (shingle)
    WHERE x.doc_id != y.doc_id GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.size + y.size - common)),
{_CONNECTED_COMPONENTS_SQL}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(smallest, doc_id) AS component_id
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON doc_id = components.a
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""

DEDUPLICATED_LINES_SQL = r"""
WITH cut AS (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM cut),
runs AS (
    SELECT *, line || chr(10) || lead(line, 1) OVER doc || chr(10) || lead(line, 2) OVER doc AS run
    FROM lines WINDOW doc AS (PARTITION BY doc_id ORDER BY place)),
judged AS (
    SELECT *, regexp_matches(coalesce(run, ''), '[^\x20\x09-\x0D]')
        AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS later
    FROM runs),
marked AS (SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS covered FROM judged),
cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT covered), '') AS kept,
        count(*) AS n_lines, count(*) FILTER (covered) AS removed
    FROM marked GROUP BY doc_id)
SELECT doc_id, kept AS text, coalesce(n_lines, 0) AS n_lines, coalesce(removed, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
