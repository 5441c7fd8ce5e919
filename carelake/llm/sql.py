"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATE_DOCUMENTS = r"""
    SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(normalized) AS text_sha256
    FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalized FROM documents)
    WINDOW copies AS (PARTITION BY normalized)
"""

TOP_COLLOCATIONS = r"""
    WITH pieces AS (
        SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
        )), '[^\x20\x09]+') AS words
        FROM documents
    ), counts AS MATERIALIZED (
        SELECT lang, words[start:start + size - 1] AS part, count(*) AS f
        FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM pieces, range(1, 4) sizes(size))
        GROUP BY ALL
    ), candidates AS (
        SELECT lang, part AS words, f AS a FROM counts WHERE len(part) > 1 AND f >= 10
    ), longer AS (
        SELECT lang, unnest([words[1:2], words[2:3]]) AS words, a FROM candidates WHERE len(words) = 3
    ), cuts AS (
        SELECT *, unnest(range(1, len(words))) AS k FROM candidates c
        WHERE NOT EXISTS (FROM longer WHERE lang = c.lang AND words = c.words AND 100 * a >= 50 * c.a)
    ), scored AS (
        SELECT c.lang, array_to_string(words, ' ') AS phrase, a, head.f AS l, tail.f AS r,
               (1000000::HUGEINT * a * a // (head.f::HUGEINT * tail.f))::BIGINT AS score
        FROM cuts c
        JOIN counts head ON head.lang = c.lang AND head.part = words[:k]
        JOIN counts tail ON tail.lang = c.lang AND tail.part = words[k + 1:]
        QUALIFY row_number() OVER (PARTITION BY c.lang, words ORDER BY score, k) = 1
    )
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
           phrase, a, l, r, n, score
    FROM scored JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(part) = 1 GROUP BY lang) USING (lang)
    QUALIFY rank <= 2000
"""
