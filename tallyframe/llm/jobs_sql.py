"""Brute-force DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

_WHITESPACE_PATTERN = r"'[\x20\x09-\x0D]+'"

# Connected components: the minimum id reachable from each node `a` in the symmetric edge list `links`.
_COMPONENTS_CTE = """
reached(a, b) AS (FROM links UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a),
components AS (SELECT a, min(b) AS component_id FROM reached GROUP BY a)"""

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256(normalised) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), {_WHITESPACE_PATTERN}, ' ', 'g') AS normalised FROM documents)
WINDOW copies AS (PARTITION BY normalised)"""

EMBEDDING_COMPONENTS = f"""
WITH RECURSIVE vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT one.vec_id AS a, other.vec_id AS b FROM vectors one, vectors other
    WHERE a <> b AND list_cosine_similarity(one.vector, other.vector) >= 0.95
),
{_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.a = vec_id) AS n_links,
       coalesce(component_id, vec_id) AS component_id, coalesce(components.component_id, vec_id) = vec_id AS kept
FROM embeddings LEFT JOIN components ON components.a = vec_id"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, list_filter(regexp_split_to_array(lowered, {_WHITESPACE_PATTERN}), lambda word: word <> '') AS words
    FROM (
        SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
        FROM documents
    )
),
shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words)
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 3, 1)
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
links AS (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM (FROM shingles JOIN sizes USING (doc_id)) one
    JOIN (FROM shingles JOIN sizes USING (doc_id)) other USING (shingle)
    GROUP BY a, b, one.n, other.n
    HAVING 100 * count(*) >= 80 * (one.n + other.n - count(*))
),
{_COMPONENTS_CTE}
SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(component_id, doc_id) AS component_id,
       coalesce(components.component_id, doc_id) = doc_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON a = doc_id"""

_TERMS_EXPR = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
))"""

BENCHMARK_MATCHES = f"""
WITH counts AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS_EXPR} AS term FROM documents) GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS length FROM counts GROUP BY doc_id),
corpus AS (SELECT count(*) AS n_docs, sum(length) AS total_length FROM lengths),
norms AS (SELECT doc_id, 25 + 75 * length * n_docs // total_length AS norm FROM lengths, corpus),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM counts, corpus GROUP BY term, n_docs
),
scores AS (
    SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 8 * norm)))::BIGINT AS score
    FROM (SELECT item_id, {_TERMS_EXPR} AS term FROM benchmark)
    JOIN counts USING (term) JOIN weights USING (term) JOIN norms USING (doc_id)
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10"""
