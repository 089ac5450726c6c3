"""Extract JSON fragments while preserving their original text.

Spark's JSON functions re-serialize what they parse, which converts every decimal to a double.
Raw data must not lose precision, so Python's C scanner is used only to find where each value ends.
"""

import json
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tenderhouse.runtime.session import expose_package_to_workers

_SPACE = " \t\n\r"
_DELIMITER_PATTERN = re.compile(f"[{_SPACE}]*(.?)[{_SPACE}]*", re.DOTALL)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_SCANNER = json.JSONDecoder(
    parse_float=str, parse_int=str, parse_constant=_reject_constant
)


def _iter_items(
    text: str, opening: str, closing: str, separators: str
) -> Iterator[tuple[object, str]]:
    """Yield (value, raw text) for each item between the brackets; raise ValueError if malformed."""
    delimiter = _DELIMITER_PATTERN.match(text)
    item_count = 0
    if delimiter[1] != opening:
        raise ValueError(f"expected {opening}")
    if text.startswith(closing, delimiter.end()):
        delimiter = _DELIMITER_PATTERN.match(text, delimiter.end())
    while delimiter[1] == (
        separators[(item_count - 1) % len(separators)] if item_count else opening
    ):
        value, end = _SCANNER.raw_decode(text, delimiter.end())
        yield value, text[delimiter.end() : end]
        delimiter = _DELIMITER_PATTERN.match(text, end)
        item_count = item_count + 1
    if (
        delimiter[1] != closing
        or delimiter.end() < len(text)
        or item_count % len(separators)
    ):
        raise ValueError(f"expected a final {closing}")


def _parse_members(text: str | None) -> dict[str, tuple[object, str]] | None:
    try:
        items = list(_iter_items(text or "", "{", "}", ":,"))
    except (ValueError, RecursionError):
        return None
    if not all(raw_text.startswith('"') for _, raw_text in items[::2]):
        return None
    return {name: member for (name, _), member in zip(items[::2], items[1::2])}


def extract_object_fields(
    text: Column, array_field: str, scalar_fields: Sequence[str]
) -> Column:
    """Extract selected fields into a struct; null unless ``text`` is exactly one valid JSON object.

    ``array_field`` keeps its raw text and ``length`` holds its element count. If it is missing or
    not an array, it defaults to ``[]``. The ``scalar_fields`` are null unless they are strings or
    numbers.
    """
    field_names = [array_field, *scalar_fields]
    struct_type = pa.struct(
        {**dict.fromkeys(field_names, pa.string()), "length": pa.int32()}
    )

    def extract_fields(body: str | None) -> tuple | None:
        if (members := _parse_members(body)) is None:
            return None
        (elements, raw_text), *scalars = (
            members.get(name, (None, "")) for name in field_names
        )
        if not isinstance(elements, list):
            elements, raw_text = [], "[]"
        values = [
            v.encode(errors="replace") if isinstance(v, str) else None
            for v, _ in scalars
        ]
        return raw_text, *values, len(elements)

    @F.arrow_udf(", ".join([*(f"{name} string" for name in field_names), "length int"]))
    def extract_fields_udf(bodies: pa.Array) -> pa.Array:
        return pa.array([extract_fields(body.as_py()) for body in bodies], struct_type)

    expose_package_to_workers(SparkSession.active())
    return extract_fields_udf(F.try_validate_utf8(text))


def split_json_array(json_array: Column | str) -> Column:
    """Split a valid JSON array into the raw text of its elements."""

    @F.arrow_udf("array<string>")
    def split_array_udf(texts: pa.Array) -> pa.Array:
        elements = [
            [raw_text for _, raw_text in _iter_items(text.as_py(), "[", "]", ",")]
            for text in texts
        ]
        return pa.array(elements, pa.list_(pa.string()))

    expose_package_to_workers(SparkSession.active())
    return split_array_udf(json_array)
