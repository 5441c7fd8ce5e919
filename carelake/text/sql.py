"""DuckDB reference SQL for the text queries that have a closed form. The tests compare query results against it."""

_WORDS = r"regexp_extract_all(lower(coalesce(text, '')), '\pL+')"

_TERM_COUNTS = r"""(
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\pL\pN_]{2,}')) AS term FROM documents) GROUP BY ALL
)"""

SPLIT_SENTENCES = r"""
    SELECT doc_id, generate_subscripts(kept, 1)::INT AS sentence_no, unnest(kept) AS sentence
    FROM (SELECT doc_id,
                 [regexp_replace(piece, '^[\s\v]+|[\s\v]+$', '', 'g')
                  FOR piece IN regexp_extract_all(text, '(?s).*?(?:[.!?][\s\v]|$)')
                  IF regexp_matches(piece, '[^\s\v]')] AS kept
          FROM documents)
"""

TOKENIZE_DOCUMENTS = f"""
    SELECT doc_id, len(tokens)::INT AS n_tokens, len(kept)::INT AS n_kept,
           coalesce(array_to_string(kept, ' '), '') AS kept_text
    FROM (SELECT *, [token FOR token IN tokens IF token NOT IN (
                         'a', 'an', 'and', 'are', 'as', 'at', 'be', 'by', 'for', 'from', 'in', 'is', 'it', 'of', 'on',
                         'or', 'that', 'the', 'this', 'to', 'was', 'with')] AS kept
          FROM (SELECT doc_id, {_WORDS} AS tokens FROM documents))
"""

LEMMATIZE_DOCUMENTS = f"""
    WITH tokens AS (
        SELECT doc_id, lang, unnest(found) AS token, generate_subscripts(found, 1) AS nth
        FROM (SELECT doc_id, lang, {_WORDS} AS found FROM documents)
    ), forms AS (
        SELECT token, regexp_replace(token, ending[1] || '$', ending[2]) AS form
        FROM (SELECT token, unnest([['', ''], ['s', ''], ['ses', 's'], ['ves', 'f'], ['xes', 'x'], ['zes', 'z'],
                                    ['ches', 'ch'], ['shes', 'sh'], ['men', 'man'], ['ies', 'y']]) AS ending
              FROM (SELECT DISTINCT token FROM tokens))
    ), lemmas AS (
        SELECT token, first(form ORDER BY length(form), form) AS lemma FROM forms
        WHERE form IN (SELECT token FROM tokens WHERE lang = 'en' AND length(token) >= 3) GROUP BY token
    )
    SELECT doc_id, coalesce(string_agg(coalesce(lemma, token), ' ' ORDER BY nth), '') AS lemmatized,
           (count(*) FILTER (lemma <> token))::INT AS n_changed
    FROM (SELECT doc_id FROM documents) LEFT JOIN tokens USING (doc_id) LEFT JOIN lemmas USING (token) GROUP BY doc_id
"""

TERM_VOCABULARY = f"""
    SELECT term, sum(tf)::BIGINT AS occurrences, row_number() OVER (ORDER BY term) - 1 AS term_index
    FROM {_TERM_COUNTS} GROUP BY term
"""

BAG_OF_WORDS = f"""
    SELECT doc_id, term, dense_rank() OVER (ORDER BY term) - 1 AS term_index, tf AS term_count FROM {_TERM_COUNTS}
"""

TF_IDF = f"""
    SELECT doc_id, term, tf, df, score / sqrt(sum(score * score) OVER (PARTITION BY doc_id)) AS weight
    FROM (SELECT *, tf * (ln((1 + (SELECT count(*) FROM documents)) / (1 + df)) + 1) AS score
          FROM (SELECT *, count(*) OVER (PARTITION BY term) AS df FROM {_TERM_COUNTS}))
"""

TERM_VECTOR_CELLS = f"SELECT doc_id, dense_rank() OVER (ORDER BY term) - 1 AS term_index, weight FROM ({TF_IDF})"

PLACE_MENTIONS = r"""
    WITH entries AS (
        SELECT DISTINCT regexp_extract_all(lower(listed), '[\pL\pN]+') AS phrase, label
        FROM (SELECT unnest([facility, district, province]) AS listed, unnest(['ORG', 'GPE', 'GPE']) AS label
              FROM facilities)
    ), places AS (
        SELECT row_id, tokens, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS nth
        FROM (SELECT row_id, regexp_extract_all(lower(note), '[\pL\pN]+') AS tokens FROM lab_orders)
    )
    SELECT row_id, nth::INT AS token_no, array_to_string(phrase, ' ') AS entity, label
    FROM places JOIN entries ON token = phrase[1] WHERE tokens[nth:nth + len(phrase) - 1] = phrase
"""

_WORD_PATTERN = r"[\pL\pM\pN]+(?:[-.''’][\pL\pM\pN]+)*"
_INITIALS_PATTERN = r"\p{Lu}\pM*(?:[-.]\p{Lu}\pM*)*\."


def _log_likelihood_term(observed: str, expected: str) -> str:
    return f"CASE WHEN {observed} > 0 THEN 2 * ({observed}) * ln(({observed}) / ({expected})) ELSE 0 END"


def _association_score(hits: str) -> str:
    miss_term = _log_likelihood_term(
        f"occurrences - {hits}", "occurrences * (1 - rate)"
    )
    return f"CASE WHEN {hits} > occurrences * rate THEN {_log_likelihood_term(hits, 'occurrences * rate')} + {miss_term} ELSE 0 END"


_BOUNDARY_MODEL_CTES = rf"""
    pieces AS MATERIALIZED (
        SELECT *, regexp_extract(piece, '({_WORD_PATTERN}\.)[\s\v]+$', 1) AS ending,
               lead(piece) OVER (PARTITION BY article_id ORDER BY nth) AS next_piece
        FROM (SELECT article_id, text, unnest(found) AS piece, generate_subscripts(found, 1) AS nth
              FROM (SELECT *, regexp_extract_all(regexp_replace(text, '^[\s\v]+', ''),
                                                 '(?s).*?(?:[.!?]["''’”»›)\]}}]*[\s\v]+|$)') AS found
                    FROM articles))
        WHERE piece <> ''
    ), words AS MATERIALIZED (
        SELECT word, count(*) AS occurrences
        FROM (SELECT unnest(regexp_extract_all(text, '{_WORD_PATTERN}')) AS word FROM articles) GROUP BY word
    ), gaps AS (
        SELECT ending, regexp_extract(next_piece, '{_WORD_PATTERN}') AS opening, count(*) AS n
        FROM pieces WHERE next_piece IS NOT NULL GROUP BY ending, piece, next_piece
    ), starters AS (
        SELECT word
        FROM (SELECT opening AS word, sum(n) AS after_gap,
                     sum(sum(n)) OVER () / (SELECT sum(occurrences) FROM words) AS rate
              FROM gaps GROUP BY opening) JOIN words USING (word)
        WHERE word <> lower(word) AND lower(word) IN (SELECT word FROM words)
          AND 2 * after_gap >= occurrences AND {_association_score("after_gap")} >= 10.83
    ), endings AS (
        SELECT ending, sum(n)::BIGINT AS with_point,
               count(*) FILTER (word IS NOT NULL) AS before_starter,
               count(*) FILTER (word IS NULL AND regexp_matches(opening, '^\p{{Ll}}')) AS before_lower_case,
               count(*) - before_starter - before_lower_case AS before_other,
               count(*) / sum(count(*)) OVER () AS share
        FROM gaps LEFT JOIN starters ON opening = word WHERE ending <> '' GROUP BY ending
    ), abbreviations AS (
        SELECT ending AS abbreviation, occurrences, with_point, before_starter, before_lower_case, before_other,
               {_association_score("with_point")} AS point_ratio,
               {_log_likelihood_term("before_starter", "starters_expected")}
               + {_log_likelihood_term("before_lower_case", "lower_case_expected")}
               + {_log_likelihood_term("before_other", "others_expected")} AS follower_ratio
        FROM (SELECT *, sum(with_point) OVER () / (SELECT sum(occurrences) FROM words) AS rate,
                     share * sum(before_starter) OVER () AS starters_expected,
                     share * sum(before_lower_case) OVER () AS lower_case_expected,
                     share * sum(before_other) OVER () AS others_expected
              FROM endings) JOIN words ON ending = word || '.'
        WHERE least(point_ratio, follower_ratio) >= 10.83 AND 4 * before_starter <= starters_expected
    )
"""

ARTICLE_ABBREVIATIONS = f"WITH {_BOUNDARY_MODEL_CTES} FROM abbreviations"

ARTICLE_SENTENCES = rf"""
    WITH {_BOUNDARY_MODEL_CTES}, judged AS (
        SELECT *, regexp_extract(next_piece, '{_WORD_PATTERN}') IN (FROM starters)
                  AND NOT regexp_matches(next_piece, '^{_INITIALS_PATTERN}')
                  OR NOT (ending IN (SELECT abbreviation FROM abbreviations) OR regexp_full_match(ending, '{_INITIALS_PATTERN}')
                          OR regexp_matches(next_piece, '^\p{{Ll}}') AND regexp_matches(text, '\p{{Lu}}')) AS is_cut
        FROM pieces
    ), numbered AS (
        SELECT *, 1 + count(*) FILTER (is_cut) OVER earlier AS sentence_no,
               1 + length(regexp_extract(text, '^[\s\v]*')) + coalesce(sum(length(piece)) OVER earlier, 0) AS start
        FROM judged
        WINDOW earlier AS (PARTITION BY article_id ORDER BY nth ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    SELECT article_id, sentence_no::INT AS sentence_no, min(start)::INT AS start,
           regexp_replace(string_agg(piece, '' ORDER BY nth), '[\s\v]+$', '') AS sentence
    FROM numbered GROUP BY article_id, sentence_no
"""
