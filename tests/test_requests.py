"""Test request validation against Python's built-in JSON parser."""

import json
import math
import random

from tests import handmade
from tests.handmade import parse_timestamp, body
from tripcast.schemas import BASE_FEATURES
from tripcast.sources.requests import (
    rejected_requests,
    valid_requests,
    validate_requests,
)


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant, parse_int=float)
    except ValueError:
        return None


def finite_float_or_none(value):
    if isinstance(value, bool):
        return float(value)
    if isinstance(value, str) and value == value.strip():
        value = parse_strict_json(value)
    return value if isinstance(value, float) and math.isfinite(value) else None


def expected_validation_result(text):
    fields = parse_strict_json(text)
    if not isinstance(fields, dict):
        return "malformed", [], [None] * len(BASE_FEATURES)
    feature_values = [finite_float_or_none(fields.get(name)) for name in BASE_FEATURES]
    failing_fields = [
        name for name, value in zip(BASE_FEATURES, feature_values) if value is None
    ]
    return "invalid" if failing_fields else "valid", failing_fields, feature_values


def generate_fuzzed_bodies(count):
    """Yield synthetic request bodies, most of them corrupted at one or two random positions."""
    rng = random.Random(11)
    values = [
        "true",
        '"2.5"',
        '{"a": [1, "x"]}',
        '"a\\u0041"',
        "-0",
        "1e400",
        "9" * 30,
        "[true]",
    ]
    fragments = [
        *"{}[],:\"\\' \n\t\f0.-+eE/é",
        "",
        "true",
        "false",
        "null",
        "NaN",
        "/**/",
        "\0",
    ]
    for _ in range(count):
        field_names = rng.sample([*BASE_FEATURES, "note", "_seal"], rng.randrange(4))
        text = body(**{name: rng.choice(values) for name in field_names})
        for _ in range(rng.randrange(3)):
            non_identifier_positions = [
                n for n, char in enumerate(text + " ") if not char.isidentifier()
            ]
            position = rng.choice(non_identifier_positions)
            text = (
                text[:position]
                + rng.choice(fragments)
                + text[position + rng.randrange(2) :]
            )
        yield text


def make_requests_df(spark, bodies):
    rows = [(n, parse_timestamp("2021-01-04"), text) for n, text in enumerate(bodies)]
    return handmade.table(spark, "score_requests", rows)


def test_validation_matches_strict_parser_on_fuzzed_bodies(spark):
    rows = validate_requests(
        make_requests_df(spark, generate_fuzzed_bodies(20_000))
    ).collect()
    assert {row.status for row in rows} == {"valid", "invalid", "malformed"}
    for row in rows:
        actual = row.status, row.failing_fields, [row[name] for name in BASE_FEATURES]
        assert actual == expected_validation_result(row.body), row.body


def test_splits_valid_and_rejected_requests(spark):
    validated_df = validate_requests(
        make_requests_df(spark, [body(), body(direction=None), "?"])
    )
    (valid_row,) = valid_requests(validated_df).collect()
    assert [valid_row[name] for name in BASE_FEATURES] == list(range(25))
    rejected_df = rejected_requests(validated_df).select(
        "status", "failing_fields", "body"
    )
    assert sorted(rejected_df.collect()) == [
        ("invalid", ["direction"], body(direction=None)),
        ("malformed", [], "?"),
    ]
