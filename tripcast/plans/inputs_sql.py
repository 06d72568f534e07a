"""Common table expressions (CTEs) shared by the DuckDB reference queries.

They favour the most literal formulation over performance, so that they share no optimisations
with the Spark code they validate.
"""

from collections.abc import Iterable

from tripcast.schemas import BASE_FEATURES, STATELESS_FEATURES, ROLES


def expand_template(template: str, names: Iterable, separator: str = ", ") -> str:
    """Substitute each name for ``#`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("#", str(name)) for name in names)


def haversine_distance(lat: str, lon: str) -> str:
    """Return a SQL expression for the haversine distance in km from the pickup to a point."""
    return f"""2 * 6371 * asin(sqrt(pow(sin(radians({lat} - pickup_latitude) / 2), 2)
        + cos(radians(pickup_latitude)) * cos(radians({lat}))
        * pow(sin(radians({lon} - pickup_longitude) / 2), 2)))"""


def nearest_center(lat: str, lon: str, centers_table: str = "cluster_centers") -> str:
    return f"""CASE WHEN {lat} + {lon} IS NOT NULL THEN (SELECT min({{
        'distance': ({lat} - c.latitude) * ({lat} - c.latitude)
            + ({lon} - c.longitude) * ({lon} - c.longitude),
        'id': c.cluster_id}}).id FROM {centers_table} c) END"""


def cell(degrees: str, scale: int) -> str:
    return f"round_even({degrees} * {scale}, 0)::BIGINT"


NULL_NON_FINITE = "CASE WHEN isfinite(#) THEN # END AS #"
COORDINATES = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)

HOLDOUT_FOLD = """CASE WHEN ('0x' || left(md5('42:' || id), 8))::BIGINT % 10000 < 2000
    THEN 'valid' ELSE 'train' END"""

TRIPS_CTE = f"""
trips AS (
    SELECT * REPLACE ({expand_template(NULL_NON_FINITE, COORDINATES)})
    FROM (SELECT 'train' AS split, * FROM trips_train
          UNION ALL BY NAME SELECT 'test' AS split, * FROM trips_test))"""

# Row-level columns derived from ``trips``.
DERIVED_COLUMNS_CTE = f"""
plain AS (
    SELECT * REPLACE (coalesce(store_and_fwd_flag = 'Y', false)::BIGINT AS store_and_fwd_flag),
        date_trunc('second', pickup_datetime) AS pickup_second,
        pickup_datetime::DATE AS pickup_date,
        isodow(pickup_datetime) - 1 AS pickup_weekday,
        week(pickup_datetime) AS pickup_hour_weekofyear,
        hour(pickup_datetime) AS pickup_hour,
        minute(pickup_datetime) AS pickup_minute,
        24 * pickup_weekday + pickup_hour AS pickup_week_hour,
        make_timestamp(round_even(epoch(pickup_second) / 3600, 0)::BIGINT * 3600000000)
            AS pickup_datetime_group,
        {haversine_distance("dropoff_latitude", "dropoff_longitude")} AS distance_haversine,
        {haversine_distance("pickup_latitude", "dropoff_longitude")}
            + {haversine_distance("dropoff_latitude", "pickup_longitude")} AS distance_dummy_manhattan,
        degrees(atan2(
            sin(radians(dropoff_longitude - pickup_longitude)) * cos(radians(dropoff_latitude)),
            cos(radians(pickup_latitude)) * sin(radians(dropoff_latitude))
                - sin(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
                * cos(radians(dropoff_longitude - pickup_longitude)))) AS direction,
        (pickup_latitude + dropoff_latitude) / 2 AS center_latitude,
        (pickup_longitude + dropoff_longitude) / 2 AS center_longitude,
        {cell("pickup_latitude", 1000)} AS pickup_lat_bin,
        {cell("pickup_longitude", 1000)} AS pickup_long_bin,
        {cell("center_latitude", 100)} AS center_lat_bin,
        {cell("center_longitude", 100)} AS center_long_bin,
        date_diff('second', pickup_second, date_trunc('second', dropoff_datetime))
            AS check_trip_duration,
        CASE WHEN trip_duration >= 0 THEN ln(trip_duration + 1) END AS log_trip_duration,
        CASE WHEN trip_duration > 0 THEN 1000 * distance_haversine / trip_duration END
            AS avg_speed_h,
        CASE WHEN trip_duration > 0 THEN 1000 * distance_dummy_manhattan / trip_duration END
            AS avg_speed_m
    FROM trips)"""

STATELESS_FEATURES_CTE = f"{TRIPS_CTE}, {DERIVED_COLUMNS_CTE}"

TIME_OFFSETS_CTE = f"""{STATELESS_FEATURES_CTE},
timed AS (
    SELECT *,
        date_diff('second', (SELECT min(pickup_second) FROM plain WHERE split = 'train'),
                  pickup_second) AS pickup_dt
    FROM plain),
binned AS (SELECT *, floor(pickup_dt / 10800)::BIGINT AS pickup_dt_bin FROM timed)"""

CLUSTERED_CTE = f"""{TIME_OFFSETS_CTE},
clustered AS MATERIALIZED (
    SELECT *, {expand_template(nearest_center("#_latitude", "#_longitude") + " AS #_cluster", ROLES)}
    FROM binned)"""

_ENDPOINT_SELECT = """SELECT split, id, '#' AS role, #_latitude AS latitude, #_longitude AS longitude,
    pickup_datetime FROM trips WHERE #_latitude IS NOT NULL AND #_longitude IS NOT NULL"""

POINTS_CTE = f"points AS ({expand_template(_ENDPOINT_SELECT, ROLES, ' UNION ALL ')})"

# PCA axes: the eigenvectors of the covariance matrix [[a, b], [b, c]] of ``points``.
AXES_CTE = """
moments AS (
    SELECT count(*) AS points, avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude,
        var_samp(latitude) AS a, covar_samp(latitude, longitude) AS b, var_samp(longitude) AS c
    FROM points HAVING count(*) > 1),
directions AS (
    SELECT *, (a + c) / 2 + (1 - 2 * axis) * sqrt((a - c) * (a - c) / 4 + b * b) AS axis_variance,
        CASE WHEN b <> 0 THEN b ELSE ((a >= c) = (axis = 0))::DOUBLE END AS north,
        CASE WHEN b <> 0 THEN axis_variance - a ELSE 1 - north END AS east,
        sqrt(north * north + east * east)
            * sign(CASE WHEN abs(north) >= abs(east) THEN north ELSE east END) AS signed_length
    FROM (SELECT *, unnest([0, 1])::BIGINT AS axis FROM moments)),
axes AS (
    SELECT axis, north / signed_length AS latitude_loading,
        east / signed_length AS longitude_loading, axis_variance, mean_latitude, mean_longitude,
        points
    FROM directions)"""


def build_rotated_cte(source: str) -> str:
    """Build the ``rotated`` CTE, which projects the coordinates in ``source`` onto the PCA axes."""
    projections = ", ".join(
        f"""(SELECT ({role}_latitude - mean_latitude) * latitude_loading
                + ({role}_longitude - mean_longitude) * longitude_loading
            FROM axes WHERE axis = {axis}) AS {role}_pca{axis}"""
        for role in ROLES
        for axis in range(2)
    )
    return f"""{POINTS_CTE}, {AXES_CTE},
rotated AS (
    SELECT *, abs(dropoff_pca0 - pickup_pca0) + abs(dropoff_pca1 - pickup_pca1) AS pca_manhattan
    FROM (SELECT *, {projections} FROM {source}))"""


ROUTES_CTE = f"""
routes AS (
    SELECT split, id, {expand_template(NULL_NON_FINITE, ["total_distance", "total_travel_time"])}, number_of_steps
    FROM (SELECT 'train' AS split, * FROM routes_train_a
          UNION ALL SELECT 'train', * FROM routes_train_b
          UNION ALL SELECT 'test', * FROM routes_test)),
fastest AS (
    SELECT * FROM routes
    QUALIFY row_number() OVER (PARTITION BY split, id ORDER BY total_travel_time NULLS LAST,
                               total_distance NULLS LAST, number_of_steps NULLS LAST) = 1)"""

# ``requests``: deduplicated requests with their validation status and one column per feature.
REQUESTS_CTE = rf"""
bodies AS (
    SELECT DISTINCT request_id, received_at,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{{')
            AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'),
                                   '(?i)nan|inf|,\s*[\]}}]')
        THEN body END AS object
    FROM score_requests),
sent AS (
    SELECT request_id, field.key AS name,
        last(CASE WHEN field.type = 'BOOLEAN' THEN field.value::BOOLEAN::INT::VARCHAR
                  ELSE field.value ->> '$' END ORDER BY field.id) AS text
    FROM bodies, json_each(bodies.object) AS field
    GROUP BY ALL),
numbers AS (
    SELECT request_id, name, text::DOUBLE AS number FROM sent
    WHERE regexp_full_match(text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(text AS DOUBLE))),
typed_requests AS (
    SELECT request_id, received_at, object IS NULL AS malformed,
        {expand_template("max(number) FILTER (name = '#') AS #", BASE_FEATURES)}
    FROM bodies LEFT JOIN numbers USING (request_id)
    GROUP BY ALL),
requests AS (
    SELECT *,
        [name FOR name IN [{expand_template("CASE WHEN # IS NULL THEN '#' END", BASE_FEATURES)}]
            IF name IS NOT NULL AND NOT malformed] AS failing_fields,
        CASE WHEN malformed THEN 'malformed' WHEN len(failing_fields) > 0 THEN 'invalid'
             ELSE 'valid' END AS status
    FROM typed_requests)"""


def build_scored_cte(source: str, models: str = "model_name = 'served'") -> str:
    """``leaves`` and ``scored``: the source's rows walked down the trees. Needs WITH RECURSIVE."""
    feature_value = f"""CASE node.feature {expand_template("WHEN '#' THEN r.#::DOUBLE", STATELESS_FEATURES, " ")} END"""
    return f"""
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {source}),
walk(row_no, node_id) AS (
    SELECT row_no, unnest((SELECT list(node_id) FROM model_nodes WHERE node_depth = 0 AND {models}))
    FROM numbered
    UNION ALL
    SELECT row_no, CASE WHEN {feature_value} IS NULL THEN missing_id
                        WHEN {feature_value} < threshold THEN yes_id ELSE no_id END
    FROM walk JOIN model_nodes node USING (node_id) JOIN numbered r USING (row_no)
    WHERE NOT is_leaf),
leaves AS (
    SELECT row_no, model_name, tree_no, leaf_value
    FROM walk JOIN model_nodes USING (node_id) WHERE is_leaf),
scored AS MATERIALIZED (
    SELECT *, exp(log_prediction) - 1 AS prediction
    FROM numbered JOIN (
        SELECT row_no, model_name, sum(leaf_value ORDER BY tree_no) AS log_prediction
        FROM leaves GROUP BY ALL) USING (row_no))"""


# ``bins``: 100 equal-width bins over ``observed.value``.
BINS_CTE = """
span AS (
    SELECT min(value) - (min(value) = max(value))::INT * 0.5 AS low,
        max(value) + (min(value) = max(value))::INT * 0.5 AS high
    FROM observed HAVING count(value) > 0),
bins AS (
    SELECT bin, bin * ((high - low) / 100) + low AS lower_edge,
        CASE WHEN bin = 99 THEN high ELSE (bin + 1) * ((high - low) / 100) + low END AS upper_edge
    FROM (SELECT *, unnest(range(100)) AS bin FROM span))"""

IN_BIN = "value >= lower_edge AND (value < upper_edge OR bin = 99)"
