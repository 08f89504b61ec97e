"""DuckDB SQL equivalents of the price queries, run against views of the standard tables."""

_LISTINGS_CTE = """
    fields AS (
        SELECT line_id, file_name, string_split(trim(line, chr(9)), ',') AS field FROM listing_lines
    ),
    listings AS (
        SELECT line_id, file_name, field[-12] AS district, field[-8] AS room_type,
               CASE WHEN regexp_full_match(field[-7], '[0-9]+') THEN field[-7]::DOUBLE END AS price
        FROM fields
    )
"""
_MOMENT_AGGREGATES = "count(price) AS n, avg(price) AS mean, var_pop(price) AS variance"

RAW_LISTING_FIELDS = f"""
    WITH {_LISTINGS_CTE}
    SELECT line_id, field[-12] AS district, field[-8] AS room_type, field[-7] AS price FROM fields
"""

PRICED_LISTINGS = f"WITH {_LISTINGS_CTE} SELECT * FROM listings WHERE price IS NOT NULL"

VALID_PRICES = f"SELECT line_id, file_name, price FROM ({PRICED_LISTINGS})"

FILE_PREVIEWS = """
    SELECT 'head' AS side, * FROM listing_lines
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_id) <= 3
    UNION ALL
    SELECT 'tail', * FROM listing_lines
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_id DESC) <= 3
"""

MEAN_PRICE = f"SELECT count(*) AS n, avg(price) AS mean FROM ({PRICED_LISTINGS})"

PRICE_VARIANCE = (
    f"SELECT count(*) AS n, var_pop(price) AS variance FROM ({PRICED_LISTINGS})"
)

FILE_SUMMARIES = f"WITH {_LISTINGS_CTE} SELECT file_name, {_MOMENT_AGGREGATES} FROM listings GROUP BY file_name"

POOLED_SUMMARIES = """
    WITH counted AS (
        SELECT is_total, CASE WHEN NOT is_total THEN district END AS district, mean, variance,
               CASE WHEN n > 0 AND isfinite(mean) AND isfinite(variance) THEN n END AS weight
        FROM price_summaries, (VALUES (false), (true)) AS grain(is_total)
        UNION ALL
        SELECT true, NULL, NULL, NULL, NULL
    ),
    centred AS (
        SELECT *, sum(weight * mean) OVER pool / sum(weight) OVER pool AS centre
        FROM counted WINDOW pool AS (PARTITION BY is_total, district)
    )
    SELECT is_total, district, coalesce(sum(weight), 0)::BIGINT AS n, any_value(centre) AS mean,
           sum(weight * (variance + (centred.mean - centre) ** 2)) / sum(weight) AS variance
    FROM centred GROUP BY is_total, district
"""

PRICE_ROLLUP = f"""
    SELECT CASE grouping(district, room_type) WHEN 0 THEN 'room' WHEN 1 THEN 'district' ELSE 'all'
           END AS grain, district, room_type, {_MOMENT_AGGREGATES}
    FROM ({PRICED_LISTINGS}) GROUP BY ROLLUP (district, room_type)
"""

PRICE_OUTLIERS = f"""
    SELECT line_id, district, price,
           (price - avg(price) OVER area) / nullif(stddev_pop(price) OVER area, 0) AS z_score
    FROM ({PRICED_LISTINGS}) WINDOW area AS (PARTITION BY district)
    QUALIFY abs(z_score) > 3
"""
