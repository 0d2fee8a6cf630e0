"""Brute-force DuckDB reference queries for the jobs in `jobs` that can be expressed in SQL."""

# Rows are deduplicated to one vector per id, as in `vectors.filter_valid_vectors`.
BEST_INNER_PRODUCTS = """WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN max(embedding)] AS whole
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(embedding) > 0 AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    GROUP BY vec_id),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.whole, v.whole)::BIGINT AS score
    FROM vectors q JOIN vectors v ON len(q.whole) = len(v.whole) AND q.vec_id != v.vec_id
    WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5"""

TEXT_NEAR_DUPLICATES = r"""WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT line, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT line, string_agg(word, ' ') OVER five AS shingle FROM placed
    WINDOW five AS (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)),
sizes AS (SELECT line, doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (line) GROUP BY ALL),
common AS (
    SELECT a.line, b.line AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT a.doc_id AS src, b.doc_id AS dst
    FROM common JOIN sizes a USING (line) JOIN sizes b ON b.line = other
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)),
reached AS (
    SELECT doc_id, doc_id AS member FROM texts
    UNION SELECT doc_id, dst FROM reached JOIN links ON src = member)
SELECT doc_id, n_shingles, component_id
FROM sizes LEFT JOIN (SELECT doc_id, min(member) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)"""

# DuckDB has no CRC-32 function, so compute it for each distinct feature by reducing over its hex-encoded bytes.
RESAMPLED_DOCUMENTS = r"""WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, in_target, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text, false AS in_target FROM documents UNION ALL SELECT NULL, text, true FROM benchmark)),
placed AS (SELECT line, in_target, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
runs AS (
    SELECT line, in_target, word, word || ' ' || lead(word) OVER onward AS two, lead(word, 2) OVER onward AS third
    FROM placed WINDOW onward AS (PARTITION BY line ORDER BY place)),
features AS MATERIALIZED (
    FROM (SELECT line, in_target, unnest([word, two, two || ' ' || third]) AS feature FROM runs)
    WHERE feature IS NOT NULL),
checksums AS (
    SELECT feature, xor(4294967295, list_reduce(
        [4294967295] || flatten([[('0x' || pair)::BIGINT, 0, 0, 0, 0, 0, 0, 0]
                                 FOR pair IN regexp_extract_all(hex(feature), '..')]),
        lambda crc, byte: xor(xor(crc, byte) >> 1, 3988292384 * (xor(crc, byte) & 1)))) % 10000 AS bucket
    FROM (SELECT DISTINCT feature FROM features)),
hashed AS MATERIALIZED (SELECT line, in_target, bucket FROM features JOIN checksums USING (feature)),
gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000)::DOUBLE / ((s + 1) * (sum(t) OVER () + 10000)::DOUBLE))) AS gain
    FROM (SELECT bucket, count_if(NOT in_target) AS s, count_if(in_target) AS t FROM hashed GROUP BY bucket)),
scored AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
           weight + floor(-1000 * ln(-ln(
               (('0x' || sha256('42:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296)))::BIGINT AS score,
           n_words >= 20 AND doc_id IS NOT NULL AS eligible
    FROM (SELECT line, doc_id, len(words) AS n_words FROM texts WHERE NOT in_target)
    LEFT JOIN hashed USING (line) LEFT JOIN gains USING (bucket) GROUP BY line, doc_id, n_words)
SELECT doc_id, n_features, weight, score, if(eligible AND place <= 5 * n // 100, place, NULL) AS rank
FROM (SELECT *, count(*) OVER (PARTITION BY eligible) AS n,
             row_number() OVER (PARTITION BY eligible ORDER BY score DESC, doc_id) AS place FROM scored)"""

# Each node is keyed by its list of turns. Turns with the same turn number are ordered by hash.
CONVERSATION_PREFIXES = r"""WITH said AS (
    SELECT conv_id, turn, sha256(concat(length(coalesce(role, '')), ':', role, ':', text))[:32] AS digest,
           len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS words
    FROM conversations WHERE conv_id IS NOT NULL),
paths AS (SELECT conv_id, list({'digest': digest, 'words': words} ORDER BY turn NULLS FIRST, digest) AS path
          FROM said GROUP BY conv_id),
members AS (SELECT conv_id, path, unnest(range(len(path) + 1)) AS depth FROM paths),
nodes AS MATERIALIZED (
    SELECT path[:depth] AS prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
           sha256(coalesce(string_agg(conv_id, ',' ORDER BY conv_id) FILTER (len(path) = depth), '')) AS ends_sha256
    FROM members GROUP BY ALL),
subtrees AS (
    SELECT a.prefix, count_if(b.depth = a.depth + 1)::BIGINT AS n_children,
           count_if(NOT EXISTS (FROM nodes c WHERE c.depth = b.depth + 1 AND c.prefix[:b.depth] = b.prefix)) AS leaves,
           coalesce(sum((b.n_convs - 1) * b.prefix[-1].words), 0)::BIGINT AS saved_tokens
    FROM nodes a JOIN nodes b ON b.depth >= a.depth AND b.prefix[:a.depth] = a.prefix GROUP BY a.prefix)
SELECT n.conv_id, n.depth, p.conv_id AS parent_conv_id, n.n_convs, n_children, leaves::BIGINT AS n_leaves,
       saved_tokens, n.ends_sha256
FROM nodes n JOIN subtrees USING (prefix) LEFT JOIN nodes p ON p.depth = n.depth - 1 AND p.prefix = n.prefix[:p.depth]"""
