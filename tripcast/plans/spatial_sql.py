"""DuckDB SQL equivalents of the queries in :mod:`tripcast.plans.spatial`."""

from tripcast.plans.inputs_sql import (
    AXES_CTE,
    CLUSTERED_CTE,
    POINTS_CTE,
    TRIPS_CTE,
    cell,
    expand_template,
    nearest_center,
    build_rotated_cte,
)

_IN_CITY = (
    "#_latitude BETWEEN 40.63 AND 40.85 AND #_longitude BETWEEN -74.03 AND -73.75"
)
_EXTENT = "min(pickup_#) AS min_#, avg(pickup_#) AS mean_#, max(pickup_#) AS max_#"

STACK_POINTS = f"WITH {TRIPS_CTE}, {POINTS_CTE} SELECT split, id, role, latitude, longitude FROM points"

FILTER_CITY_BOX = f"""
WITH {TRIPS_CTE}
SELECT split, id, pickup_latitude, pickup_longitude,
    coalesce({expand_template(_IN_CITY, ["dropoff"])}, false) AS dropoff_inside
FROM trips WHERE {expand_template(_IN_CITY, ["pickup"])}"""

PRINCIPAL_AXES = f"WITH {TRIPS_CTE}, {POINTS_CTE}, {AXES_CTE} SELECT * FROM axes"

ROTATED_COORDINATES = f"""
WITH {TRIPS_CTE}, {build_rotated_cte("trips")}
SELECT split, id, pickup_pca0, pickup_pca1, dropoff_pca0, dropoff_pca1, pca_manhattan
FROM rotated"""

ROTATED_PICKUP_DENSITY = f"""
WITH {TRIPS_CTE}, {build_rotated_cte("trips")}
SELECT {expand_template(cell("pickup_pca#", 1000) + " AS pca#_bin", range(2))}, count(*) AS trips
FROM rotated WHERE split = 'train' AND pickup_pca0 IS NOT NULL GROUP BY ALL"""

ASSIGN_CLUSTERS = f"""
WITH {CLUSTERED_CTE} SELECT split, id, pickup_cluster, dropoff_cluster FROM clustered"""

CLUSTER_FOOTPRINTS = f"""
WITH {CLUSTERED_CTE}
SELECT cluster_id, count(id) AS pickups, {expand_template(_EXTENT, ["latitude", "longitude"])}
FROM cluster_centers LEFT JOIN clustered ON pickup_cluster = cluster_id AND split = 'train'
GROUP BY cluster_id"""

_K_MEANS_STEPS = ", ".join(f"""
centers_{step + 1} AS MATERIALIZED (
    SELECT cluster_id, coalesce(avg(p.latitude), min(old.latitude)) AS latitude,
        coalesce(avg(p.longitude), min(old.longitude)) AS longitude, count(p.id) AS points
    FROM centers_{step} old LEFT JOIN (
        SELECT *, {nearest_center("p.latitude", "p.longitude", f"centers_{step}")} AS cluster_id
        FROM points p) p USING (cluster_id)
    GROUP BY cluster_id)""" for step in range(10))

REFINE_CLUSTER_CENTERS = f"""
WITH {TRIPS_CTE}, {POINTS_CTE}, centers_0 AS (SELECT * FROM cluster_centers), {_K_MEANS_STEPS}
SELECT * FROM centers_10"""
