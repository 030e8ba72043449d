"""Brute-force DuckDB versions of the corpus jobs expressible in SQL. They require small tables with unique ids."""

# The retained text consists of the gaps before each repeated window and before the end of the text.
REPEATED_PASSAGES = """
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes, strlen(coalesce(text, '')) AS n_bytes FROM documents
), windows AS (
    SELECT doc_id, unnest(range(n_bytes - 199)) AS start,
           unnest([bytes[n + 1 : n + 200] FOR n IN range(n_bytes - 199)]) AS content
    FROM texts
), repeated AS (
    SELECT doc_id, start FROM windows WHERE content IN (SELECT content FROM windows GROUP BY ALL HAVING count(*) > 1)
), gaps AS (
    SELECT doc_id, start AS gap_end, closes,
           lag(start + 200) OVER (PARTITION BY doc_id ORDER BY start) AS covered, coalesce(covered, 0) AS gap_start
    FROM (SELECT *, false AS closes FROM repeated UNION ALL SELECT doc_id, n_bytes, true FROM texts)
    QUALIFY covered IS NULL OR gap_end > covered
)
SELECT doc_id, n_bytes, (n_bytes - sum(gap_end - gap_start))::BIGINT AS n_removed,
       count(*) FILTER (NOT closes) AS n_spans,
       sha256(unhex(string_agg(hex(bytes[gap_start + 1 : gap_end]), '' ORDER BY gap_start))) AS kept_sha256
FROM gaps JOIN texts USING (doc_id)
GROUP BY doc_id, n_bytes"""

NEAR_DUPLICATE_EMBEDDINGS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(part), false) FOR part IN embedding])
      AND list_bool_or([part != 0 FOR part IN embedding])
), links AS (
    SELECT one.vec_id, other.vec_id AS other_id
    FROM usable one JOIN usable other ON one.label = other.label AND one.vec_id != other.vec_id
    WHERE if(len(one.vector) = len(other.vector), list_cosine_similarity(one.vector, other.vector), 0) >= 0.98
), reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (vec_id) WHERE origin < other_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached
GROUP BY vec_id"""

BEST_MATCHING_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * part::DOUBLE) FOR part IN embedding] AS vector FROM embeddings
    WHERE len([part FOR part IN embedding IF isfinite(part)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_inner_product(query.vector[:len(other.vector)], other.vector[:len(query.vector)])::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders(filter_order) AS (
    SELECT '' UNION ALL SELECT filter_order || letter FROM orders, letters WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, instr(filter_order, letter)::INT AS step, letter FROM orders, letters
    WHERE length(filter_order) = 5
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), outcomes AS (
    SELECT part,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
           concat(if(len(words) < 200, 'A', ''),
                  if(100 * list_unique(words) < 50 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 3 * length(whole), 'C', ''),
                  if(regexp_matches(whole, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', '')) AS fails
    FROM texts
), fates AS (
    SELECT *, contains(fails, letter) AS failing, translate(fails, left(filter_order, step - 1), '') != fails AS gone
    FROM outcomes, steps
)
SELECT part, filter_order, step,
       count(*) FILTER (NOT gone AND NOT failing) AS kept,
       count(*) FILTER (NOT gone AND failing) AS removed,
       count(*) FILTER (gone AND failing) AS redundant,
       count(*) FILTER (fails = letter) AS unique_fails,
       count(*) FILTER (NOT gone AND failing AND good) AS good_lost,
       count(*) FILTER (NOT gone AND failing AND toxic) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
       letter AS "filter"
FROM fates GROUP BY part, filter_order, step, letter"""
