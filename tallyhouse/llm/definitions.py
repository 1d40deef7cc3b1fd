"""Reference queries in plain DuckDB SQL that define the expected output of some of the reports."""

EXACT_DUPLICATES = """
WITH digests AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    row_number() OVER (equal ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, text_sha256
FROM digests
WINDOW equal AS (PARTITION BY text_sha256)
"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, list_distinct(list_transform(range(greatest(len(words) - 4, sign(len(words)))),
        lambda at_word: array_to_string(words[at_word + 1 : at_word + 5], ' '))) AS shingles
    FROM split
), held AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
"""

REPEATED_PASSAGES = r"""
WITH words AS (
    SELECT doc_id, unnest(split) AS word, generate_subscripts(split, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS split FROM documents)
), runs AS (
    SELECT *, count(*) OVER ahead AS width, string_agg(word, ' ') OVER ahead AS run
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, width = 13 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeated FROM runs
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS MATERIALIZED (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(translate(text,
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang, unnest(list_transform(range(len(words) - width + 1),
            lambda at_word: words[at_word + 1 : at_word + width])) AS words
        FROM pieces, range(1, 5) AS widths(width)
    )
    GROUP BY ALL HAVING f >= 30
), nested AS (
    SELECT longer.lang, longer.words[at_word : at_word + width - 1] AS words, max(f) AS longer_f
    FROM counts longer, range(2, 4) AS widths(width), range(1, 4) AS places(at_word)
    WHERE width < len(longer.words) AND at_word + width - 1 <= len(longer.words)
    GROUP BY ALL
), scored AS (
    SELECT whole.lang, whole.words, whole.f AS a, head.f AS l, tail.f AS r,
        (2000000::HUGEINT * whole.f // (head.f + tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) whole
    JOIN counts head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN counts tail ON tail.lang = whole.lang AND tail.words = whole.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1
), kept AS (
    SELECT *, array_to_string(words, ' ') AS phrase
    FROM scored JOIN totals USING (lang) LEFT JOIN nested USING (lang, words)
    WHERE 100 * coalesce(longer_f, 0) < 80 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM kept
QUALIFY rank <= 2000
"""

BENCHMARK_MATCHES = r"""
WITH terms AS MATERIALIZED (
    SELECT is_item, id, term, count(*) AS tf
    FROM (
        SELECT is_item, id, unnest(regexp_extract_all(translate(text,
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM (
            SELECT false AS is_item, doc_id AS id, text FROM documents
            UNION ALL SELECT true, item_id, text FROM benchmark
        )
    )
    GROUP BY ALL
), held AS MATERIALIZED (
    SELECT id AS doc_id, term, tf, count(*) OVER (PARTITION BY term) AS df,
        sum(tf) OVER (PARTITION BY id) AS length
    FROM terms WHERE NOT is_item
), corpus AS (
    SELECT count(DISTINCT doc_id) AS size, sum(tf) AS total_length FROM held
), scores AS (
    SELECT id AS item_id, doc_id, sum(
        floor(1000 * ln((2 * size + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * length * size // total_length)))
    )::BIGINT AS score
    FROM (SELECT id, term FROM terms WHERE is_item) JOIN held USING (term), corpus
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""
