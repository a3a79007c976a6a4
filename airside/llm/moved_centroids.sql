-- The given centroids, each moved to the mean of its nearest points, rounded down.
WITH unmoved AS (FROM {0}), sums AS (
    SELECT cluster, i, sum(point[i]) AS total, count(*) AS size
    FROM ${nearest_centroids: unmoved}, range(1, 65) AS components(i)
    GROUP BY ALL
), means AS (
    SELECT cluster, list((total // size - (total % size < 0)::INT)::BIGINT ORDER BY i) AS mean FROM sums GROUP BY ALL
)
SELECT cluster, ifnull(mean, centroid) AS centroid FROM unmoved LEFT JOIN means USING (cluster)
