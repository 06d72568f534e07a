"""Parse and validate prediction requests: JSON bodies with a number for every model feature."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    isnull,
    lit,
    regexp_replace,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from tripcast.functions.values import with_pushdown_barrier, finite
from tripcast.schemas import BASE_FEATURES, DOUBLE, STRING, struct_of

_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # Populated on any parse error, even if the parser recovers.
    "columnNameOfCorruptRecord": "broken",
}
_SENTINEL_FIELD = "_seal"


def _booleans_as_digits(body: Column) -> Column:
    """Replace JSON booleans with 1 and 0 so parsing can tell them from strings such as "true".

    A match inside a string contains a colon, so it cannot affect a number or a feature name.
    """
    for literal, digit in (("true", "1"), ("false", "0")):
        rewritten = regexp_replace(
            body, rf"(:\s*+){literal}(?=\s*+[,}}])", f"$1 {digit}"
        )
        body = when(body.contains(literal), rewritten).otherwise(body)
    return body


def _parse_number(text: Column) -> Column:
    return when(text.rlike(_JSON_NUMBER), text.try_cast("double"))


def _with_parsed_values(
    requests: DataFrame,
    output_col: str,
    body: Column,
    features: Sequence[str],
    data_type: DataType,
) -> DataFrame:
    """Add a feature array, null unless the body is one strict JSON object matching the schema.

    Spark's parser ignores trailing content after the first value. To detect it, the body is
    wrapped in an array between two sentinel objects containing its hash, which it cannot forge.
    """
    digest = col("_digest")
    items = col("_parsed.items")
    sentinel = concat(lit(f'{{"{_SENTINEL_FIELD}":'), digest, lit("}"))
    envelope = concat(
        lit('{"items":['), sentinel, lit(","), body, lit(","), sentinel, lit("]}")
    )
    item_schema = struct_of(
        **dict.fromkeys(features, data_type), **{_SENTINEL_FIELD: STRING}
    )
    envelope_schema = struct_of(items=ArrayType(item_schema), broken=STRING)

    header, fields, trailer = (get(items, index) for index in range(3))
    is_well_formed = (
        col("_parsed.broken").isNull() & (size(items) == 3) & fields.isNotNull()
    )
    is_single_object = (
        is_well_formed
        & (header[_SENTINEL_FIELD] == digest)
        & (trailer[_SENTINEL_FIELD] == digest)
    )
    values = when(is_single_object, array(*[fields[feature] for feature in features]))
    return (
        requests.withColumn("_digest", xxhash64("body").cast("string"))
        .withColumn(
            "_parsed",
            with_pushdown_barrier(from_json(envelope, envelope_schema, _STRICT_JSON)),
        )
        .withColumn(output_col, with_pushdown_barrier(values))
    )


def _with_numeric_features(requests: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``numbers`` feature array, with null elements for invalid features.

    The array itself is null for a malformed body. Most bodies parse directly as doubles; only the
    rest fall back to string parsing, which is much slower.
    """
    body = col("body")
    with_doubles = _with_parsed_values(requests, "plain", body, features, DOUBLE)
    fallback_body = when(col("plain").isNull(), _booleans_as_digits(body))
    numbers = transform(coalesce("plain", transform("texts", _parse_number)), finite)
    with_fallback = _with_parsed_values(
        with_doubles, "texts", fallback_body, features, STRING
    )
    return with_fallback.withColumn("numbers", with_pushdown_barrier(numbers))


def validate_requests(
    requests: DataFrame, features: Sequence[str] = BASE_FEATURES
) -> DataFrame:
    """Validate requests, adding ``status``, ``failing_fields`` and a double column per feature.

    A field is valid if it is a finite number, a string containing only such a number, or a
    boolean. The status is ``malformed`` unless the body is one strict JSON object, ``invalid`` if
    any field fails validation, and ``valid`` otherwise. Extra fields are ignored; duplicate keys
    use the last value.
    """
    numbers = col("numbers")
    status = when(numbers.isNull(), "malformed").when(
        exists(numbers, isnull), "invalid"
    )
    failing_fields = F.filter(
        lit(list(features)), lambda _, index: numbers[index].isNull()
    )
    return (
        _with_numeric_features(requests, features)
        .withColumn("status", status.otherwise("valid"))
        .select(
            *requests.columns,
            "status",
            when(col("status") == "invalid", failing_fields)
            .otherwise(array())
            .alias("failing_fields"),
            *[numbers[index].alias(name) for index, name in enumerate(features)],
        )
    )


def valid_requests(validated: DataFrame) -> DataFrame:
    """Return the valid requests as typed rows ready for scoring."""
    return validated.filter(col("status") == "valid").drop(
        "body", "status", "failing_fields"
    )


def rejected_requests(validated: DataFrame) -> DataFrame:
    """Return invalid and malformed requests with their status, failing fields and raw body."""
    return validated.filter(col("status") != "valid").select(
        "request_id", "received_at", "status", "failing_fields", "body"
    )
