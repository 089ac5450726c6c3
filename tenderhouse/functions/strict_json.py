"""Strict JSON parsing on top of ``from_json``.

By default, ``from_json`` accepts single quotes and NaN, ignores trailing content after the first
value, and reads a single object as a one-element array. This module wraps the input in an array
that ends with a sentinel marker, and accepts it only if exactly one value precedes the marker.
Input that closes the array early drops the marker, and cannot forge it or the array's key because
both are random.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tenderhouse.schemas import TEXT, columns

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
MARKER = uuid4().hex
VALUES_FIELD = f"values_{MARKER}"


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one valid JSON value. Never returns null."""
    values = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',"{MARKER}"]')),
        ArrayType(TEXT),
        STRICT_JSON_OPTIONS,
    )
    return F.slice(values, 2, 2).eqNullSafe(F.array(F.lit(MARKER)))


def _build_marker_json(data_type: DataType) -> str:
    """Build a JSON value of ``data_type`` with the marker as its first leaf."""
    if isinstance(data_type, StructType):
        return f'{{"{data_type[0].name}":{_build_marker_json(data_type[0].dataType)}}}'
    if isinstance(data_type, ArrayType):
        return f"[{_build_marker_json(data_type.elementType)}]"
    return f'"{MARKER}"'


def parse_json(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``; null unless it is one JSON value of that top-level type.

    ``data_type`` must be a struct or an array whose first leaf is a string. A field with a type
    mismatch becomes null without affecting other fields. Well-formed input is parsed once; only
    input that the parser flags as a corrupt record is validated a second time.
    """
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{VALUES_FIELD}":['),
            text,
            F.lit(f",{_build_marker_json(data_type)}]}}"),
        ),
        columns(**{VALUES_FIELD: ArrayType(data_type)}, complaint=TEXT),
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "complaint"},
    )

    def unwrap_value(parsed: Column) -> Column:
        is_single_value = F.to_json(
            F.get(parsed[VALUES_FIELD], 1)
        ) == _build_marker_json(data_type)
        is_valid = parsed["complaint"].isNull() | is_json(text)
        return F.when(is_single_value & is_valid, F.get(parsed[VALUES_FIELD], 0))

    # Bind the envelope to a lambda variable so Spark does not re-parse it for every reference.
    return F.get(F.transform(F.array(envelope), unwrap_value), 0)
