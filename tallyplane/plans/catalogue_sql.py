"""DuckDB SQL equivalents of the catalogue queries, run against views of the standard tables."""

_RAW_TAGS = """(
    SELECT *, trim(piece, ' ') AS tag
    FROM (SELECT *, unnest(string_split(tags_lastfm, ';')) AS piece FROM artists)
    WHERE piece <> ''
)"""
_TAGS = f"(SELECT * FROM {_RAW_TAGS} WHERE tag <> '')"

PARSED_ARTIST_RECORDS = """
    SELECT line_id, f[1] AS mbid, f[2] AS artist_mb, f[3] AS artist_lastfm, f[4] AS country_mb,
           f[5] AS country_lastfm, f[6] AS tags_mb, f[7] AS tags_lastfm,
           try_cast(regexp_extract(f[8], '^[+-]?[0-9]+$') AS INTEGER) AS listeners_lastfm,
           try_cast(regexp_extract(f[9], '^[+-]?[0-9]+$') AS INTEGER) AS scrobbles_lastfm,
           CASE lower(f[10]) WHEN 'true' THEN true WHEN 'false' THEN false END AS ambiguous_artist
    FROM (SELECT line_id, string_split(line, ',') AS f FROM artist_lines WHERE line_no <> 1)
"""

UPSERTED_CATALOGUE = f"""
    WITH updates AS (
        SELECT records.* EXCLUDE (line_id)
        FROM ({PARSED_ARTIST_RECORDS}) AS records JOIN artist_lines USING (line_id)
        WHERE len(string_split(line, ',')) = 10 AND mbid <> ''
        QUALIFY row_number() OVER (PARTITION BY mbid ORDER BY line_id DESC) = 1
    )
    SELECT * FROM artists ANTI JOIN updates USING (mbid)
    UNION ALL
    SELECT * FROM updates
"""

ARTISTS_RANKED_BY_PLAYS = """
    SELECT row_number() OVER (ORDER BY scrobbles_lastfm DESC, artist_lastfm, mbid) AS chart_no,
           mbid, artist_lastfm, scrobbles_lastfm
    FROM artists
"""

MOST_PLAYED_ARTIST = """
    SELECT artist_mb, scrobbles_lastfm FROM artists
    ORDER BY scrobbles_lastfm DESC, artist_mb LIMIT 1
"""

TOP_ARTISTS_BY_LISTENERS = """
    SELECT artist_lastfm, listeners_lastfm,
           (row_number() OVER (ORDER BY listeners_lastfm DESC, artist_lastfm))::INTEGER AS chart_no
    FROM artists QUALIFY chart_no <= 10
"""

TAGGED_UK_ARTISTS = """
    SELECT mbid, artist_lastfm, tags_lastfm FROM artists
    WHERE country_lastfm = 'United Kingdom' AND tags_lastfm <> ''
"""

LISTENERS_PER_COUNTRY = """
    SELECT country_lastfm, sum(listeners_lastfm)::BIGINT AS total_listeners
    FROM artists GROUP BY country_lastfm
"""

TOP_COUNTRIES_BY_LISTENERS = f"""
    {LISTENERS_PER_COUNTRY} ORDER BY total_listeners DESC, country_lastfm LIMIT 10
"""

TOP_COUNTRIES_BY_PLAYS = """
    SELECT country_lastfm, sum(scrobbles_lastfm)::BIGINT AS total_plays
    FROM artists GROUP BY country_lastfm ORDER BY total_plays DESC, country_lastfm LIMIT 10
"""

PLAYS_REGRESSION_PER_COUNTRY = """
    SELECT country_lastfm, count(*) AS n,
           regr_slope(scrobbles_lastfm, listeners_lastfm) AS slope,
           regr_intercept(scrobbles_lastfm, listeners_lastfm) AS intercept
    FROM artists WHERE listeners_lastfm IS NOT NULL AND scrobbles_lastfm IS NOT NULL
    GROUP BY country_lastfm HAVING n >= 10 AND count(DISTINCT listeners_lastfm) > 1
"""

ARTIST_TAGS = f"SELECT mbid, artist_lastfm, scrobbles_lastfm, tag FROM {_TAGS}"

TAG_COUNTS = f"SELECT tag, count(*) AS count_tag FROM {_TAGS} GROUP BY tag"

TAG_COUNT_LINES = f"SELECT count_tag || chr(9) || tag AS line FROM ({TAG_COUNTS})"

COUNTRY_TAG_COUNTS = f"""
    SELECT country_lastfm, tag, count(*) AS count_tag FROM {_TAGS} GROUP BY country_lastfm, tag
"""

MAX_PLAYS_PER_TAG = f"""
    SELECT tag, max(scrobbles_lastfm) AS scrobbles_lastfm FROM {_TAGS} GROUP BY tag
"""

TAG_TOTALS = f"""
    SELECT tag, count(*) AS count_tag, sum(listeners_lastfm)::BIGINT AS total_listeners,
           max(scrobbles_lastfm) AS max_scrobbles
    FROM {_TAGS} GROUP BY tag
"""

TAG_PLAY_MOMENTS = f"""
    SELECT tag, count(scrobbles_lastfm) AS n, avg(scrobbles_lastfm) AS mean,
           var_pop(scrobbles_lastfm) AS variance
    FROM {_TAGS} GROUP BY tag
"""

TOP_TAGS_UNTRIMMED = f"""
    SELECT tag, count(*) AS count_tag FROM {_RAW_TAGS}
    GROUP BY piece, tag ORDER BY count_tag DESC, piece LIMIT 10
"""

TOP_TAGS_TRIMMED = f"{TAG_COUNTS} ORDER BY count_tag DESC, tag LIMIT 10"

TOP_UK_TAG = f"""
    SELECT tag, count(*) AS count_tag FROM {_RAW_TAGS} WHERE country_lastfm = 'United Kingdom'
    GROUP BY piece, tag ORDER BY count_tag DESC, piece LIMIT 1
"""

TOP_TAG_PER_COUNTRY = f"""
    SELECT * FROM ({COUNTRY_TAG_COUNTS})
    QUALIFY row_number() OVER (PARTITION BY country_lastfm ORDER BY count_tag DESC, tag) = 1
"""

DISTINCTIVE_COUNTRY_TAGS = f"""
    WITH weights AS (
        SELECT country_lastfm, tag, count_tag AS tf,
               count_tag * ln(
                   (SELECT count(DISTINCT nullif(country_lastfm, '')) + 1 FROM artists)
                   / (count(*) OVER (PARTITION BY tag) + 1)
               ) AS tf_idf
        FROM ({COUNTRY_TAG_COUNTS}) WHERE country_lastfm <> ''
    )
    SELECT *, (row_number() OVER country)::INTEGER AS tag_no
    FROM weights WINDOW country AS (PARTITION BY country_lastfm ORDER BY tf_idf DESC, tag)
    QUALIFY tag_no <= 5
"""

TOP_TAG_OCCURRENCES = f"""
    SELECT tag, mbid, artist_lastfm, scrobbles_lastfm
    FROM {_TAGS} JOIN ({TOP_TAGS_TRIMMED}) USING (tag)
"""

MOST_PLAYED_PER_TOP_TAG = f"""
    SELECT artist_lastfm, scrobbles_lastfm, tag
    FROM {_RAW_TAGS} JOIN ({TOP_TAGS_UNTRIMMED}) USING (tag)
    QUALIFY scrobbles_lastfm = max(scrobbles_lastfm) OVER (PARTITION BY tag)
"""

MOST_PLAYED_PER_TAG = f"""
    SELECT tag, mbid, artist_lastfm, scrobbles_lastfm FROM {_TAGS}
    QUALIFY scrobbles_lastfm = max(scrobbles_lastfm) OVER (PARTITION BY tag)
"""
