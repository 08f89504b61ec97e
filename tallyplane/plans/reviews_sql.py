"""DuckDB SQL for the review queries, run on views of the standard tables."""

REVIEW_TEXTS = "SELECT review_id, review FROM reviews WHERE review IS NOT NULL"

CORPUS_SIZE = "SELECT count(review) AS n_docs FROM reviews"

# Unicode lowercases a dotted capital I (U+0130) to i plus a combining dot, which DuckDB omits.
CLEAN_TEXTS = f"""
    SELECT review_id,
           regexp_replace(
               trim(lower(replace(review, chr(304), 'i' || chr(775))), ' '), '[^a-z0-9]+', ' ', 'g'
           ) AS clean_text
    FROM ({REVIEW_TEXTS})
"""

REVIEW_WORDS = f"""
    SELECT review_id, (generate_subscripts(words, 1) - 1)::INTEGER AS word_no, unnest(words) AS word
    FROM (SELECT review_id, string_split(clean_text, ' ') AS words FROM ({CLEAN_TEXTS}))
"""

REVIEW_TOKENS = f"""
    SELECT review_id, word AS token FROM ({REVIEW_WORDS})
    WHERE length(word) > 1 OR word BETWEEN '0' AND '9'
"""

TERM_FREQUENCY = (
    f"SELECT review_id, token, count(*) AS tf FROM ({REVIEW_TOKENS}) GROUP BY ALL"
)

DOCUMENT_FREQUENCY = (
    f"SELECT token, count(*) AS df FROM ({TERM_FREQUENCY}) GROUP BY token"
)

INVERSE_DOCUMENT_FREQUENCY = f"""
    SELECT token, df, ({CORPUS_SIZE}) AS n_docs, ln((({CORPUS_SIZE}) + 1) / (df + 1)) AS idf
    FROM ({DOCUMENT_FREQUENCY})
"""

TOP_VOCABULARY = f"""
    SELECT token, df, (row_number() OVER (ORDER BY df DESC, token))::INTEGER AS token_no
    FROM ({DOCUMENT_FREQUENCY}) QUALIFY token_no <= 100
"""

_VOCABULARY = f"({INVERSE_DOCUMENT_FREQUENCY} ORDER BY df DESC, token LIMIT 100)"

TFIDF_WEIGHTS_LONG = f"""
    SELECT review_id, token, tf * idf AS tf_idf
    FROM ({TERM_FREQUENCY}) JOIN {_VOCABULARY} USING (token)
"""

# Review text parsed from the raw lines, with column names matching the reviews table.
NEW_REVIEWS = r"""
    SELECT line_id AS review_id,
           nullif(CASE WHEN starts_with(line, '"') THEN split_part(replace(line, '\"', '?'), '"', 2)
                       ELSE split_part(line, ',', 1) END, '') AS review
    FROM review_lines WHERE line_no <> 1 AND trim(line, ' ') <> ''
"""

NEW_REVIEW_WEIGHTS = f"""
    SELECT review_id AS line_id, token, tf * idf AS tf_idf
    FROM (WITH reviews AS ({NEW_REVIEWS}) {TERM_FREQUENCY}) JOIN {_VOCABULARY} USING (token)
"""

_MEAN_WEIGHTS = ", ".join(f"""coalesce(sum(tf_idf) FILTER (rating = '{stars}'), 0)
        / (SELECT nullif(count(review), 0) FROM reviews WHERE rating = '{stars}')
        AS rating_{stars}""" for stars in range(1, 6))

TOKEN_WEIGHTS_BY_RATING = f"""
    SELECT token, {_MEAN_WEIGHTS}
    FROM ({TFIDF_WEIGHTS_LONG}) JOIN reviews USING (review_id) GROUP BY token
"""
