"""DuckDB SQL for the vector queries with predefined planes, run on views of the standard tables."""

_VALID_VECTOR_PREDICATE = (
    "len(features) = 32 AND len([x FOR x IN features IF isfinite(x)]) = 32"
)

_LSH_CTES = f"""
    vectors AS MATERIALIZED (SELECT vec_id, features FROM feature_vectors WHERE {_VALID_VECTOR_PREDICATE}),
    probes AS MATERIALIZED (SELECT probe_id, features FROM probe_vectors WHERE {_VALID_VECTOR_PREDICATE}),
    vector_hashes AS (
        SELECT vec_id, plane_set, band, plane_id,
               if(list_dot_product(features, normal) > 0, 1, -1) AS hash
        FROM vectors, hyperplanes
    ),
    vector_buckets AS (
        SELECT vec_id, plane_set, band, list(hash ORDER BY plane_id) AS bucket
        FROM vector_hashes GROUP BY ALL
    ),
    probe_buckets AS (
        SELECT probe_id, plane_set, band,
               list(if(list_dot_product(features, normal) > 0, 1, -1) ORDER BY plane_id) AS bucket
        FROM probes, hyperplanes GROUP BY ALL
    ),
    signatures AS (
        SELECT vec_id, plane_set, list(hash ORDER BY plane_id) AS signature
        FROM vector_hashes GROUP BY ALL
    ),
    candidates AS (
        SELECT probe_id, vec_id, list_distance(probes.features, vectors.features) AS distance
        FROM (
            SELECT DISTINCT probe_id, vec_id
            FROM probe_buckets JOIN vector_buckets USING (plane_set, band, bucket)
            WHERE plane_set = 'basic'
        )
        JOIN probes USING (probe_id) JOIN vectors USING (vec_id)
    )
"""

BASIC_SIGNATURES = f"""
    WITH {_LSH_CTES}
    SELECT vec_id, signature
    FROM feature_vectors LEFT JOIN (FROM signatures WHERE plane_set = 'basic') USING (vec_id)
"""

BANDED_SIGNATURES = f"""
    WITH {_LSH_CTES}
    SELECT vec_id, signature
    FROM feature_vectors LEFT JOIN (FROM signatures WHERE plane_set = 'banded') USING (vec_id)
"""

PAIR_DISTANCES = f"""
    WITH {_LSH_CTES}
    SELECT left_id, right_id, list_distance(a.features, b.features) AS distance
    FROM vector_pairs
    LEFT JOIN vectors AS a ON a.vec_id = left_id
    LEFT JOIN vectors AS b ON b.vec_id = right_id
"""

PAIR_AGREEMENTS = f"""
    WITH {_LSH_CTES}
    SELECT left_id, right_id,
           (1 + list_dot_product(a.signature::DOUBLE[], b.signature::DOUBLE[]) / len(a.signature))
           / 2 AS agreement
    FROM vector_pairs
    LEFT JOIN signatures AS a ON a.vec_id = left_id AND a.plane_set = 'banded'
    LEFT JOIN signatures AS b ON b.vec_id = right_id AND b.plane_set = 'banded'
"""

PROBE_NEIGHBORS = f"""
    WITH {_LSH_CTES}
    SELECT *, (row_number() OVER nearest)::INTEGER AS neighbor_no
    FROM candidates WINDOW nearest AS (PARTITION BY probe_id ORDER BY distance, vec_id)
    QUALIFY neighbor_no <= 10
"""

FIRST_PROBE_NEIGHBORS = f"""
    SELECT vec_id, distance, neighbor_no FROM ({PROBE_NEIGHBORS})
    WHERE probe_id = (SELECT min(probe_id) FROM probe_vectors WHERE {_VALID_VECTOR_PREDICATE})
"""

PROBE_MATCHES = f"WITH {_LSH_CTES} SELECT * FROM candidates WHERE distance < 0.9"

BANDED_NEAR_DUPLICATES = f"""
    WITH {_LSH_CTES},
    collisions AS (
        SELECT DISTINCT a.vec_id AS left_id, b.vec_id AS right_id
        FROM vector_buckets AS a JOIN vector_buckets AS b USING (plane_set, band, bucket)
        WHERE plane_set = 'banded' AND a.vec_id < b.vec_id
    )
    SELECT left_id, right_id, list_distance(a.features, b.features) AS distance
    FROM collisions JOIN vectors AS a ON a.vec_id = left_id JOIN vectors AS b ON b.vec_id = right_id
    WHERE distance < 0.25
"""

LABELED_MATCHES = f"""
    SELECT if(a.y IS NULL, left_id, right_id) AS unlabelled_id,
           if(a.y IS NULL, right_id, left_id) AS labelled_id, distance
    FROM ({BANDED_NEAR_DUPLICATES})
    JOIN feature_vectors AS a ON a.vec_id = left_id
    JOIN feature_vectors AS b ON b.vec_id = right_id
    WHERE (a.y IS NULL) <> (b.y IS NULL)
"""

BUCKET_REPORT = f"""
    WITH {_LSH_CTES},
    sizes AS (
        SELECT band, count(vec_id) AS size
        FROM (SELECT DISTINCT plane_set, band FROM hyperplanes WHERE plane_set = 'banded')
        LEFT JOIN vector_buckets USING (plane_set, band) GROUP BY band, bucket
    )
    SELECT band, sum(size)::BIGINT AS n_vectors, count(*) FILTER (size > 0) AS n_buckets,
           max(size) AS max_size, sum(size * (size - 1) // 2)::BIGINT AS n_pairs
    FROM sizes GROUP BY band
"""

RECALL_REPORT = f"""
    WITH {_LSH_CTES},
    first_bands AS (
        SELECT probe_id, vec_id, n_bits,
               min(band) FILTER (a.bucket[:n_bits] = b.bucket[:n_bits]) AS first_band
        FROM probe_buckets AS a JOIN vector_buckets AS b USING (plane_set, band),
             unnest([1, 2, 4, 8, 16]) AS bits(n_bits)
        WHERE plane_set = 'banded' GROUP BY ALL
    ),
    pairs AS (
        SELECT n_bits, first_band, list_distance(probes.features, vectors.features) < 0.9 AS near
        FROM first_bands JOIN probes USING (probe_id) JOIN vectors USING (vec_id)
    )
    SELECT n_bands, n_bits, count(*) FILTER (first_band < n_bands) AS n_candidates,
           count(*) FILTER (near) AS n_near,
           count(*) FILTER (near AND first_band < n_bands) AS n_found,
           n_found / nullif(n_near, 0) AS recall
    FROM (FROM unnest([1, 2, 4, 8]) AS bands(n_bands), unnest([1, 2, 4, 8, 16]) AS bits(n_bits))
    LEFT JOIN pairs USING (n_bits) GROUP BY n_bands, n_bits
"""

# Banded LSH candidates for each incoming vector, from both the stored and incoming tables.
# Includes self-matches.
_INCOMING_CANDIDATES = f"""
    WITH both_tables AS MATERIALIZED (
        SELECT 'stored' AS source, vec_id AS id, features FROM feature_vectors WHERE {_VALID_VECTOR_PREDICATE}
        UNION ALL
        SELECT 'arrived', item_id, features FROM incoming_vectors WHERE {_VALID_VECTOR_PREDICATE}
    ),
    buckets AS (
        SELECT source, id, band,
               list(list_dot_product(features, normal) > 0 ORDER BY plane_id) AS bucket
        FROM both_tables, hyperplanes WHERE plane_set = 'banded' GROUP BY ALL
    ),
    collisions AS (
        SELECT DISTINCT a.id AS item_id, b.source, b.id AS match_id
        FROM buckets AS a JOIN buckets AS b USING (band, bucket) WHERE a.source = 'arrived'
    )
    SELECT collisions.*, list_distance(a.features, b.features) AS distance
    FROM collisions
    JOIN both_tables AS a ON a.source = 'arrived' AND a.id = item_id
    JOIN both_tables AS b ON b.source = collisions.source AND b.id = match_id
"""

INDEXED_NEIGHBORS = f"""
    SELECT item_id, match_id AS vec_id, distance,
           (row_number() OVER (PARTITION BY item_id ORDER BY distance, match_id))::INTEGER
               AS neighbor_no
    FROM ({_INCOMING_CANDIDATES}) WHERE source = 'stored' QUALIFY neighbor_no <= 5
"""

INCOMING_VECTOR_LINKS = f"""
    WITH nearest AS (
        FROM ({_INCOMING_CANDIDATES})
        WHERE distance < 0.25 AND (source = 'stored' OR match_id < item_id)
        QUALIFY rank() OVER (PARTITION BY item_id ORDER BY distance, source DESC, match_id) = 1
    )
    SELECT item_id, source, match_id, distance
    FROM incoming_vectors LEFT JOIN nearest USING (item_id) WHERE {_VALID_VECTOR_PREDICATE}
"""
