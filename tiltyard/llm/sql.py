"""DuckDB reference SQL defining the expected query results for this package, over views named after the input tables."""

_ASSIGNMENT_CTE = """
assigned_{round} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - c) * (x - c)) AS distance
    FROM components JOIN centroids_{round} USING (position)
    GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""

_UPDATE_CTE = """
centroids_{next} AS MATERIALIZED (
    SELECT cluster, position, coalesce((total - (total % size + size) % size) // size, c)::BIGINT AS c
    FROM centroids_{round} LEFT JOIN (
        SELECT cluster, position, sum(x) AS total, count(*) AS size
        FROM components JOIN assigned_{round} USING (vec_id)
        GROUP BY cluster, position
    ) USING (cluster, position)
)"""

EMBEDDING_CLUSTERS = f"""
WITH kept AS (
    SELECT * FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
components AS MATERIALIZED (
    SELECT vec_id, generate_subscripts(embedding, 1) AS position, floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM kept
),
centroids_0 AS MATERIALIZED (
    SELECT cluster, position, x AS c
    FROM components JOIN (
        SELECT vec_id, row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1 AS cluster FROM kept
    ) USING (vec_id)
    WHERE cluster < 8
),
{",".join(template.format(round=iteration, next=iteration + 1) for iteration in range(10) for template in (_ASSIGNMENT_CTE, _UPDATE_CTE))},
{_ASSIGNMENT_CTE.format(round=10)}
SELECT vec_id, cluster::INTEGER AS cluster, distance::BIGINT AS distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia,
    centroid_sha256
FROM assigned_10 JOIN (
    SELECT cluster, sha256(string_agg(c::VARCHAR, ',' ORDER BY position)) AS centroid_sha256
    FROM centroids_10 GROUP BY cluster
) USING (cluster)
"""
