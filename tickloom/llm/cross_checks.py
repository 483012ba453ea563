"""Reference DuckDB SQL for validating the model-independent output columns of the Spark corpus queries.

The queries read the corpus tables by name and use brute force, so they are only suitable for small tables.
"""

_WORDS_CTE = r"""
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS tokens, len(tokens) AS n_words
    FROM documents
),
words AS (SELECT row, n_words, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM texts)"""
_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

URL_RULES_SQL = rf"""
WITH tails AS (SELECT page_id, if(contains(url, '://'), substr(url, strpos(url, '://') + 3), '') AS tail FROM pages),
addresses AS (SELECT page_id, split_part(split_part(tail, '#', 1), '?', 1) AS address FROM tails)
SELECT page_id, translate(split_part(address, '/', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host, substr(address, length(host) + 1) AS path,
       CASE WHEN '.' || host LIKE '%.example.org' AND path LIKE '/en/1%' THEN 'example.org/en/1'
            WHEN '.' || host LIKE '%.example.org' AND path LIKE '/es/%' THEN 'example.org/es/'
            WHEN '.' || host LIKE '%.com' AND path LIKE '/fr/%' THEN 'com/fr/'
            WHEN '.' || host LIKE '%.com' AND path LIKE '/de/%' THEN 'com/de/'
            WHEN '.' || host LIKE '%.org' AND path LIKE '/%' THEN 'org/' END AS rule
FROM addresses
"""

NEAR_DUPLICATE_CLUSTERS_SQL = rf"""
WITH RECURSIVE {_WORDS_CTE},
shingles AS (
    SELECT DISTINCT row, translate(string_agg(word, ' ') OVER next_four, {_LOWERCASE_TRANSLATE_ARGS}) AS shingle
    FROM words WINDOW next_four AS (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(n_words - 3, 1)
),
sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY row) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.row, b.row AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.row, b.row, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached(row, other) AS (
    SELECT row, row FROM texts
    UNION
    SELECT reached.row, links.other FROM reached JOIN links ON links.row = reached.other
)
SELECT own.doc_id, (SELECT count(*) FROM sized WHERE sized.row = own.row) AS n_shingles,
       min(member.doc_id) AS component_id, count(*) AS component_size
FROM texts own JOIN reached ON reached.row = own.row JOIN texts member ON member.row = reached.other
GROUP BY own.row, own.doc_id
"""

SECRET_COUNTS_SQL = r"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS body FROM documents),
matches AS (
    SELECT doc_id, regexp_extract_all(body, 'AKIA[A-Z0-9]+') AS keys, regexp_extract_all(body, '[0-9a-f]+') AS runs,
           regexp_extract_all(
               body, '(?i:(password|passwd|secret|token|api_?key))["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2
           ) AS assigned
    FROM texts
)
SELECT doc_id, len([one FOR one IN assigned IF length(one) >= 12]) AS n_assign,
       len([one FOR one IN keys IF length(one) >= 18]) AS n_access,
       len([one FOR one IN runs IF length(one) >= 16]) AS n_hex
FROM matches
"""

MIX_TARGETS_SQL = rf"""
WITH RECURSIVE {_WORDS_CTE},
sources AS MATERIALIZED (
    SELECT source, sum(n_words)::BIGINT AS source_size, 2 * source_size AS capacity,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM texts GROUP BY source
),
shares(per_weight) AS (
    SELECT 0::DOUBLE
    UNION
    SELECT sum(1.5::DOUBLE * source_size - if(capacity <= per_weight * weight, capacity, 0))
           / sum(weight) FILTER (WHERE capacity > per_weight * weight)
    FROM shares, sources GROUP BY per_weight
)
SELECT doc_id, n_words AS size, source_size, least(capacity, weight * (SELECT max(per_weight) FROM shares)) AS target
FROM texts JOIN sources ON texts.source IS NOT DISTINCT FROM sources.source
"""

QUALITY_COUNTS_SQL = rf"""
WITH {_WORDS_CTE},
runs AS (
    SELECT row, place, string_agg(word, ' ') OVER next_eight AS run
    FROM words WINDOW next_eight AS (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY place <= n_words - 7
),
twins AS (SELECT row, place FROM runs QUALIFY count(*) OVER (PARTITION BY row, run) > 1),
repeats AS (
    SELECT row, count(DISTINCT covered) AS repeated
    FROM (SELECT row, unnest(range(place, place + 8)) AS covered FROM twins) GROUP BY row
),
lined AS (
    SELECT *, [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
)
SELECT doc_id, n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (row)
"""

EMBEDDING_CLUSTERS_SQL = """
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row, vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
),
usable AS MATERIALIZED (
    SELECT *, sqrt(list_sum([x * x FOR x IN vector])) AS norm FROM numbered
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x != 0]) > 0
),
pairs AS MATERIALIZED (
    SELECT a.row, b.row AS other, a.vector, b.vector AS other_vector, a.norm * b.norm AS norms
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector) AND a.row != b.row
),
links AS MATERIALIZED (SELECT row, other FROM pairs WHERE list_dot_product(vector, other_vector) / norms >= 0.98),
reached(row, other) AS (
    SELECT row, row FROM numbered
    UNION
    SELECT reached.row, links.other FROM reached JOIN links ON links.row = reached.other
)
SELECT own.vec_id, (SELECT count(*) FROM links WHERE links.row = own.row) AS n_links,
       min(member.vec_id) AS component_id, own.vec_id IS NOT DISTINCT FROM component_id AS kept
FROM numbered own JOIN reached ON reached.row = own.row JOIN numbered member ON member.row = reached.other
GROUP BY own.row, own.vec_id
"""

_TERMS_EXPR = rf"unnest(regexp_extract_all(translate(text, {_LOWERCASE_TRANSLATE_ARGS}), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

BENCHMARK_MATCHES_SQL = f"""
WITH terms AS MATERIALIZED (
    SELECT row, doc_id, {_TERMS_EXPR} AS term FROM (SELECT row_number() OVER () AS row, * FROM documents)
),
asked AS (SELECT item, item_id, {_TERMS_EXPR} AS term FROM (SELECT row_number() OVER () AS item, * FROM benchmark)),
corpus AS (SELECT count(DISTINCT row) AS n_docs, count(*) AS n_terms FROM terms),
norms AS (SELECT row, 25 + (75 * count(*) * n_docs) // n_terms AS m FROM terms, corpus GROUP BY row, n_docs, n_terms),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(DISTINCT row) + 1)))::BIGINT AS w
    FROM terms, corpus GROUP BY term, n_docs
),
counts AS (SELECT row, doc_id, term, count(*) AS tf FROM terms GROUP BY ALL),
scores AS (
    SELECT item, item_id, row, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (row) GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

TOP_COLLOCATIONS_SQL = rf"""
WITH pieces AS MATERIALIZED (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM (
        SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_split_to_array(translate(text, {_LOWERCASE_TRANSLATE_ARGS}), '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
),
placed AS (
    SELECT lang, piece, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT row_number() OVER () AS piece, * FROM pieces)
),
runs AS (
    SELECT lang, word, word || ' ' || lead(word) OVER onward AS two, two || ' ' || lead(word, 2) OVER onward AS three
    FROM placed WINDOW onward AS (PARTITION BY piece ORDER BY place)
),
counts AS MATERIALIZED (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS a
    FROM (SELECT lang, unnest([word, two, three]) AS phrase FROM runs) WHERE phrase IS NOT NULL
    GROUP BY lang, phrase HAVING a >= 10
),
weakest AS (
    SELECT own.lang, own.phrase, own.a, head.a AS l, tail.a AS r,
           ((1000000::HUGEINT * own.a * own.a) // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) own
    JOIN counts head ON head.lang = own.lang AND head.words = own.words[:k]
    JOIN counts tail ON tail.lang = own.lang AND tail.words = own.words[k + 1:]
    WHERE NOT EXISTS (
        FROM counts longer WHERE longer.lang = own.lang AND len(longer.words) > len(own.words)
        AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ') AND 100 * longer.a >= 50 * own.a
    )
    QUALIFY row_number() OVER (PARTITION BY own.lang, own.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
