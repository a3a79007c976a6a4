WITH points AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), seeds AS (
    SELECT row_number() OVER (ORDER BY sha256('1:' || vec_id) NULLS LAST, point)::INT - 1 AS cluster, point AS centroid
    FROM points
    QUALIFY cluster < 16
), once AS ${moved_centroids: seeds}, twice AS ${moved_centroids: once}, thrice AS ${moved_centroids: twice}
SELECT vec_id, cluster, distance,
       sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia, sum(distance) OVER ()::BIGINT AS inertia,
       sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM ${nearest_centroids: thrice}
JOIN thrice USING (cluster)
