-- Each of the points with the nearest of the given centroids.
SELECT vec_id, point, cluster,
       list_sum([(point[i] - centroid[i]) * (point[i] - centroid[i]) FOR i IN range(1, 65)])::BIGINT AS distance
FROM points, {0}
QUALIFY row_number() OVER (PARTITION BY serial ORDER BY distance, cluster) = 1
