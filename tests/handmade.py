"""Small test tables. All rows are synthetic, and the malformed ones are intentional."""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tripcast.schemas import BASE_FEATURES, LABELLED_TRIPS, TABLES

parse_timestamp = datetime.fromisoformat


def trip(
    trip_id,
    time="2021-01-04 08:00",
    start=(40.75, -73.99),
    end=(40.76, -73.97),
    **changes,
):
    pickup_time = parse_timestamp(time) if time else None
    return {
        "id": trip_id,
        "vendor_id": 1,
        "pickup_datetime": pickup_time,
        "dropoff_datetime": pickup_time and pickup_time + timedelta(seconds=600),
        "passenger_count": 1,
        "pickup_latitude": start[0],
        "pickup_longitude": start[1],
        "dropoff_latitude": end[0],
        "dropoff_longitude": end[1],
        "store_and_fwd_flag": "N",
        "trip_duration": 600,
    } | changes


def body(suffix="", **changes):
    """Build a request body; ``changes`` maps fields to raw JSON, or to None to omit them."""
    fields = {name: str(index) for index, name in enumerate(BASE_FEATURES)} | changes
    members = [
        f"{json.dumps(name)}: {text}"
        for name, text in fields.items()
        if text is not None
    ]
    return "{" + ", ".join(members) + suffix + "}"


def line(trip_id, labelled=True, **changes):
    fields = {name: str(value) for name, value in trip(trip_id).items()} | changes
    schema = TABLES["trips_train" if labelled else "trips_test"]
    return ",".join(fields[name] for name in schema.names)


def make_stump_nodes(
    first_id, model, tree_no, feature, threshold, leaf_values, missing_goes_yes=True
):
    root_id = first_id
    yes_id = first_id + 1
    no_id = first_id + 2
    missing_id = yes_id if missing_goes_yes else no_id
    return [
        (no_id, model, tree_no, 1, True, "", 0.0, no_id, no_id, no_id, leaf_values[1]),
        (
            root_id,
            model,
            tree_no,
            0,
            False,
            feature,
            threshold,
            yes_id,
            no_id,
            missing_id,
            0.0,
        ),
        (
            yes_id,
            model,
            tree_no,
            1,
            True,
            "",
            0.0,
            yes_id,
            yes_id,
            yes_id,
            leaf_values[0],
        ),
    ]


FIXED_TABLES = {
    "cluster_centers": [
        (7, 40.75, -74.0),
        (3, 40.75, -73.5),
        (12, 40.5, -74.0),
        (5, 40.5, -74.0),
    ],
    "model_nodes": [
        *make_stump_nodes(100, "served", 0, "distance_haversine", 2.5, (6.0, 7.0)),
        *make_stump_nodes(
            10, "served", 1, "pickup_hour", 8.0, (-0.25, 0.25), missing_goes_yes=False
        ),
        *make_stump_nodes(20, "served", 2, "store_and_fwd_flag", 0.5, (0.01, 0.5)),
        *make_stump_nodes(30, "Other.model", 0, "passenger_count", 2.0, (6.5, 5.5)),
        (40, "constant", 0, 0, True, "", 0.0, 40, 40, 40, 6.25),
    ],
}

_TRAIN_TRIPS = [
    *[trip("copied")] * 120,
    trip("midnight", "2021-01-04 00:00"),
    trip("half-even", "2021-01-04 00:30", passenger_count=3),
    trip("half-odd", "2021-01-04 01:30", store_and_fwd_flag="Y"),
    trip("an-hour-on", "2021-01-04 01:00", store_and_fwd_flag="y"),
    trip(
        "fraction",
        "2021-01-04 02:30:00.900",
        dropoff_datetime=parse_timestamp("2021-01-04 02:40:02.100"),
    ),
    trip("week-53", "2021-01-03 23:59:59.999999", store_and_fwd_flag=" Y"),
    trip("clock-change", "2021-03-14 01:55", store_and_fwd_flag="Ｙ"),
    trip("skipped-hour", "2021-03-14 02:55", store_and_fwd_flag=""),
    trip("no-time", None, store_and_fwd_flag=None),
    trip("nan", start=(math.nan, -73.99), trip_duration=601),
    trip("infinite", end=(40.7, -math.inf), trip_duration=602),
    trip("standing", end=(40.75, -73.99), trip_duration=0),
    trip("south", end=(40.5, -73.99), trip_duration=-5),
    trip("far", start=(0.0, 0.0), end=(-33.9, 151.2), trip_duration=3_000_000),
    trip("tie", start=(40.75, -73.75), end=(40.625, -74.0), trip_duration=None),
    trip("edges", start=(40.63, -74.03), end=(40.66, -73.75)),
    trip("Both ", "2021-01-04 10:00"),
    {**dict.fromkeys(LABELLED_TRIPS.names), "id": "blank"},
]

_TEST_TRIPS = [
    *[trip("copied")] * 2,
    trip("both ", "2021-01-04 10:00", passenger_count=4),
    trip("Both ", "2021-01-04 10:00", end=(40.9, -73.6)),
    trip("early", "2021-01-03 23:59:58", start=(40.7, math.nan)),
    trip("before-1970", "1969-12-31 23:29:59.500"),
    trip("just-after", "2021-01-04 10:00:00.000001", passenger_count=None),
    trip("é", None),
    trip("\U0001f695"),
    trip("Ａ"),
    trip(' comma, "quote" and \\'),
    trip("two\nlines"),
    trip("id"),
    trip(""),
]

_RAW_CSV_LINES = [
    ("train_b.csv", "2021-02-01", ",".join(LABELLED_TRIPS.names)),
    ("train_b.csv", "2021-02-01", line("copied", passenger_count="5")),
    ("train_b.csv", "2021-02-01", line("copied", passenger_count="", vendor_id="-007")),
    ("train_a.csv", "2021-01-11", line("copied", passenger_count="9")),
    ("train_a.csv", "2021-01-11", line("new", pickup_datetime="2021-03-14 02:30:00")),
    (
        "train_a.csv",
        "2021-01-11",
        line("id2", store_and_fwd_flag=' "Y" ', pickup_latitude="41"),
    ),
    ("train_a.csv", "2021-01-11", "nulls,,,,,,,,,,"),
    ("train_a.csv", "2021-01-11", ""),
    ("train_a.csv", "2021-01-11", "id"),
    ("train_a.csv", "2021-01-11", " "),
    ("train_a.csv", "2021-01-11", line("far") + ","),
    ("train_c.csv", "2021-01-11", line("", vendor_id="one")),
    ("train_c.csv", "2021-01-11", line("a", vendor_id="+1", trip_duration="1" * 19)),
    ("train_c.csv", "2021-01-11", line("b", vendor_id="１", trip_duration="5\n")),
    (
        "train_c.csv",
        "2021-01-11",
        line("c", pickup_latitude="4e1", pickup_longitude="-73."),
    ),
    (
        "train_c.csv",
        "2021-01-11",
        line("d", dropoff_latitude="NaN", passenger_count="1.0"),
    ),
    ("train_c.csv", "2021-01-11", line("e", pickup_datetime="2021-02-29 10:00:00")),
    ("train_c.csv", "2021-01-11", line("f", pickup_datetime="2021-02-01 24:00:00")),
    ("train_c.csv", "2021-01-11", line("g", pickup_datetime="2021-02-01 10:00:60")),
    ("train_c.csv", "2021-01-11", line("h", dropoff_datetime="2021-2-1 10:00:00")),
    ("train_d.csv", "2021-01-11", "17,,,,,1,2.5,,,,"),
    ("test_b.csv", "2021-02-01", line("t", labelled=False, store_and_fwd_flag="Y")),
    ("test_a.csv", "2021-01-11", line("t", labelled=False)),
    ("test_a.csv", "2021-01-11", line("wrong-layout")),
    ("Train.csv", "2021-01-11", line("u", labelled=False, pickup_datetime="")),
]

_REQUEST_BODIES = [
    body(),
    body(pickup_hour="8", distance_haversine='"-1.5E+0"', store_and_fwd_flag="false"),
    " \n"
    + body(vendor_id="true", note='"a: true, b"', more='{"direction": [1, {}]}')
    + "\t",
    body(', "pickup_hour": 3', pickup_hour='"late"'),
    body(', "pickup_hour": null'),
    body(
        vendor_id='"true"',
        passenger_count='" 1"',
        direction='"01"',
        pickup_dt='"1e999"',
    ),
    body(
        vendor_id=None,
        VENDOR_ID="1",
        direction="[1]",
        pickup_dt='{"a": 1}',
        pickup_hour='""',
    ),
    body(vendor_id='"NaN"', direction='"1\\n"', pickup_dt='"1d"', pickup_hour='".5"'),
    "{}",
    None,
    "",
    "null",
    "12",
    body(","),
    body()[:-1],
    body() + "x",
    body() + ",",
    body() + "]",
    body() + body(),
    f"{body()}, {body()}",
    f"[{body()}]",
    body().replace('"', "'"),
    body(direction="NaN"),
    body(other="-Infinity"),
    body(direction="01"),
    body(note='"raw\ttab"'),
    "vendor_id=1&passenger_count=2",
]

EDGE_CASE_TABLES = {
    "trips_train": _TRAIN_TRIPS,
    "trips_test": _TEST_TRIPS,
    "routes_train_a": [
        ("copied", 900.0, 100.0, 4),
        ("copied", 800.0, 100.0, None),
        ("nan", math.nan, None, None),
        ("far", 5.0, math.inf, 1),
        ("tie", 1.0, 1.0, 1),
        ("early", 1.0, 1.0, 1),
    ],
    "routes_train_b": [
        ("copied", 800.0, 100.0, 9),
        ("copied", 1.0, None, 1),
        ("nan", None, None, None),
        ("far", None, 7.0, None),
        ("tie", 1.0, 1.0, None),
    ],
    "routes_test": [
        ("copied", 10.0, 20.0, 3),
        ("stray", 1.0, 1.0, 1),
        ("both ", None, None, None),
        ("stray", 1.0, 1.0, 1),
        ("é", 3.0, -math.inf, 2),
        ("copied", 30.0, 15.0, 2),
    ],
    "trip_lines": [
        (n, name, parse_timestamp(day), text)
        for n, (name, day, text) in enumerate(_RAW_CSV_LINES)
    ],
    "score_requests": [
        (n, parse_timestamp("2021-03-14 02:30"), text)
        for n, text in enumerate(_REQUEST_BODIES)
    ]
    * 2,
    "search_trials": [
        *[
            (n, 10, 0.1, 0.3, 6, 0.5, 1.0, rmse)
            for n, rmse in enumerate([1.0, 2.0, 3.0, 4.0, 7.0])
        ],
        *[(5, 10, 0.2, None, None, math.nan, 1.0, 50.0)] * 2,
        (6, 20, 0.1, 0.3, 6, 0.5, 1.0, None),
        (7, 20, 0.1, 0.3, 6, 0.5, 1.0, math.inf),
        (8, None, None, None, None, None, None, 0.5),
    ],
    "submission_scores": [
        (1, 0.4, 0.41),
        (2, 0.4, 0.43),
        (3, None, 0.5),
        (4, 0.3, math.nan),
    ],
}


def _to_arrow(table_name, rows):
    schema = TABLES[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_rows(path, table_name, rows):
    """Write rows (tuples or dicts) to a single Parquet file using the table's schema."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow(table_name, rows), path)


def write_tables(data_dir, **tables):
    """Write all tables to ``data_dir`` and return its path.

    Cluster centres and models default to ``FIXED_TABLES``; other tables default to empty.
    """
    for name in TABLES:
        write_rows(
            Path(data_dir, f"{name}.parquet"),
            name,
            (FIXED_TABLES | tables).get(name, []),
        )
    return str(data_dir)


def table(spark, table_name, rows):
    """Create a DataFrame from rows (tuples or dicts) using the table's schema."""
    return spark.createDataFrame(_to_arrow(table_name, rows), TABLES[table_name])
