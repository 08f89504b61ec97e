"""DuckDB SQL for the regression queries that need no training, run on views of the standard tables."""

_PREDICTION_EXPR = "1.5 * x[1] + 0.3 * x[2] - 0.7 * x[3] + 2"
_VALID_VECTOR_PREDICATE = (
    "len(x) = 3 AND isfinite(x[1]) AND isfinite(x[2]) AND isfinite(x[3])"
)
_VALID_POINTS = (
    f"(SELECT * FROM labelled_points WHERE {_VALID_VECTOR_PREDICATE} AND isfinite(y))"
)

VALID_MEASUREMENTS = r"""
    SELECT line_id, v[1] AS row_index, v[2] AS x1, v[3] AS x2, v[4] AS y
    FROM (
        SELECT line_id, [
            try_cast(regexp_extract(field, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE)
            FOR field IN string_split(line, ',')
        ] AS v
        FROM measurement_lines WHERE line_no <> 1
    )
    WHERE len(v) = 4 AND isfinite(v[1]) AND isfinite(v[2]) AND isfinite(v[3]) AND isfinite(v[4])
"""

MEASUREMENT_COLUMNS = f"SELECT line_id, x1, x2, y AS label FROM ({VALID_MEASUREMENTS})"

DESIGN_ROWS = (
    f"SELECT point_id, list_concat(x, [1, y]) AS design_row FROM {_VALID_POINTS}"
)

FIXED_MODEL_PREDICTIONS = f"""
    SELECT point_id, CASE WHEN {_VALID_VECTOR_PREDICATE} THEN {_PREDICTION_EXPR} END AS prediction
    FROM labelled_points
"""

FIXED_MODEL_ERROR = f"""
    SELECT count(*) AS n, avg(({_PREDICTION_EXPR} - y) ** 2) AS mse FROM {_VALID_POINTS}
"""

FIXED_MODEL_GRADIENT = f"""
    SELECT weight_no, avg(2 * list_append(x, 1)[weight_no] * ({_PREDICTION_EXPR} - y)) AS gradient,
           count(y) AS n
    FROM (VALUES (1), (2), (3), (4)) AS weights(weight_no) LEFT JOIN {_VALID_POINTS} ON true
    GROUP BY weight_no
"""

HOLDOUT_SUBSETS = """
    SELECT point_id,
           CASE WHEN row_number() OVER (ORDER BY point_id) <= 7 * count(*) OVER () // 10
                THEN 'train' ELSE 'test' END AS subset
    FROM labelled_points
"""
