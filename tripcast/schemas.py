"""Table schemas and model feature names."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


LABELLED_TRIPS = struct_of(
    id=STRING,
    vendor_id=BIGINT,
    pickup_datetime=TIMESTAMP_NTZ,
    dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=BIGINT,
    pickup_longitude=DOUBLE,
    pickup_latitude=DOUBLE,
    dropoff_longitude=DOUBLE,
    dropoff_latitude=DOUBLE,
    store_and_fwd_flag=STRING,
    trip_duration=BIGINT,
)

# Known only once a trip has ended.
OUTCOME_COLUMNS = ("dropoff_datetime", "trip_duration")

UNLABELLED_TRIPS = StructType(
    [f for f in LABELLED_TRIPS if f.name not in OUTCOME_COLUMNS]
)

# Route files also have a street list column, omitted here so that it is pruned on read.
ROUTES = struct_of(
    id=STRING, total_distance=DOUBLE, total_travel_time=DOUBLE, number_of_steps=BIGINT
)

TRIP_LINES = struct_of(
    line_id=BIGINT, file_name=STRING, delivered_at=TIMESTAMP_NTZ, line_text=STRING
)

REQUESTS = struct_of(request_id=BIGINT, received_at=TIMESTAMP_NTZ, body=STRING)

CENTERS = struct_of(cluster_id=BIGINT, latitude=DOUBLE, longitude=DOUBLE)

MODEL_NODES = struct_of(
    node_id=BIGINT,
    model_name=STRING,
    tree_no=BIGINT,
    node_depth=BIGINT,
    is_leaf=BOOLEAN,
    feature=STRING,
    threshold=DOUBLE,
    yes_id=BIGINT,
    no_id=BIGINT,
    missing_id=BIGINT,
    leaf_value=DOUBLE,
)

SEARCH_TRIALS = struct_of(
    trial_id=BIGINT,
    min_child_weight=BIGINT,
    eta=DOUBLE,
    colsample_bytree=DOUBLE,
    max_depth=BIGINT,
    subsample=DOUBLE,
    reg_lambda=DOUBLE,
    rmse=DOUBLE,
)

SUBMISSION = struct_of(id=STRING, trip_duration=DOUBLE)

SUBMISSION_SCORES = struct_of(submission_id=BIGINT, cv=DOUBLE, lb=DOUBLE)

TABLES = {
    "trips_train": LABELLED_TRIPS,
    "trips_test": UNLABELLED_TRIPS,
    "routes_train_a": ROUTES,
    "routes_train_b": ROUTES,
    "routes_test": ROUTES,
    "trip_lines": TRIP_LINES,
    "score_requests": REQUESTS,
    "cluster_centers": CENTERS,
    "model_nodes": MODEL_NODES,
    "search_trials": SEARCH_TRIALS,
    "submission_scores": SUBMISSION_SCORES,
}

# The 25 fields of a prediction request, in request order.
PROCESSED_TEST = struct_of(
    vendor_id=BIGINT,
    passenger_count=BIGINT,
    pickup_longitude=DOUBLE,
    pickup_latitude=DOUBLE,
    dropoff_longitude=DOUBLE,
    dropoff_latitude=DOUBLE,
    store_and_fwd_flag=BIGINT,
    pickup_weekday=BIGINT,
    pickup_hour_weekofyear=BIGINT,
    pickup_hour=BIGINT,
    pickup_minute=BIGINT,
    pickup_dt=BIGINT,
    pickup_week_hour=BIGINT,
    pickup_pca0=DOUBLE,
    pickup_pca1=DOUBLE,
    dropoff_pca0=DOUBLE,
    dropoff_pca1=DOUBLE,
    distance_haversine=DOUBLE,
    distance_dummy_manhattan=DOUBLE,
    direction=DOUBLE,
    pca_manhattan=DOUBLE,
    center_latitude=DOUBLE,
    center_longitude=DOUBLE,
    pickup_cluster=BIGINT,
    dropoff_cluster=BIGINT,
)

PROCESSED_TRAIN = StructType([*PROCESSED_TEST, LABELLED_TRIPS["trip_duration"]])

BASE_FEATURES = tuple(PROCESSED_TEST.names)

# Features that depend on fitted state: a time origin, principal axes or cluster centres.
FITTED_FEATURES = (
    "pickup_dt",
    "pickup_pca0",
    "pickup_pca1",
    "dropoff_pca0",
    "dropoff_pca1",
    "pca_manhattan",
    "pickup_cluster",
    "dropoff_cluster",
)

STATELESS_FEATURES = tuple(
    name for name in BASE_FEATURES if name not in FITTED_FEATURES
)

ROUTE_FEATURES = tuple(name for name in ROUTES.names if name != "id")

# Column name prefixes for the two trip endpoints.
ROLES = ("pickup", "dropoff")

# Values of the ``split`` column for the labelled and unlabelled tables.
SPLITS = ("train", "test")
TRIP_TABLES = ("trips_train", "trips_test")
