"""Parse records from raw pages. Each page is a JSON array of contracts stored as text."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tenderhouse.functions.strict_json import is_json, parse_json
from tenderhouse.runtime.sizing import ensure_parallelism
from tenderhouse.schemas import RECORD_SCHEMA

OK = "ok"
STATE_EMPTY = "empty"
STATE_NOT_RECORDS = "not_records"
STATE_UNREADABLE = "unreadable"

# Maps field names to JSON keys, for fields whose key is not the camelCase form of their name.
JsonKeys = Mapping[str, str]


def _to_source_schema(schema: StructType, json_keys: JsonKeys) -> StructType:
    fields = []
    for field in schema:
        first, *rest = field.name.split("_")
        key = json_keys.get(
            field.name, first + "".join(word.capitalize() for word in rest)
        )
        is_struct = isinstance(field.dataType, StructType)
        fields.append(
            StructField(
                key,
                _to_source_schema(field.dataType, {}) if is_struct else field.dataType,
            )
        )
    return StructType(fields)


def parse_record(
    text: Column, fields: Collection[str], json_keys: JsonKeys | None
) -> Column:
    """Parse the given top-level fields of a JSON record. Returns null if it is not an object."""
    schema = StructType([RECORD_SCHEMA[name] for name in fields])
    return parse_json(text, _to_source_schema(schema, json_keys or {})).cast(schema)


def parse_pages(
    pages: DataFrame,
    fields: Collection[str] | None = None,
    json_keys: JsonKeys | None = None,
) -> DataFrame:
    """Replace each page's ``conteudo`` with its parse ``state`` and, if ``ok``, its ``records``.

    Parsing is all-or-nothing: a page that is truncated or contains non-object elements yields no
    records. Pass ``fields`` to avoid decoding fields that are not needed.
    """
    schema = StructType([RECORD_SCHEMA[name] for name in fields or RECORD_SCHEMA.names])
    text = F.col("conteudo")
    records = F.col("records")
    parsed = parse_json(
        text, ArrayType(_to_source_schema(schema, json_keys or {}))
    ).cast(ArrayType(schema))
    state = (
        F.when(F.size(records) == 0, STATE_EMPTY)
        .when(F.forall(records, lambda element: element.isNotNull()), OK)
        .when(is_json(text), STATE_NOT_RECORDS)
        .otherwise(STATE_UNREADABLE)
    )
    return (
        pages.withColumn("records", parsed)
        .withColumn("state", state)
        .withColumn("records", F.when(F.col("state") == OK, records))
        .drop("conteudo")
    )


def explode_pages(
    pages: DataFrame,
    fields: Collection[str] | None = None,
    json_keys: JsonKeys | None = None,
) -> DataFrame:
    """Explode pages into one row per record, plus a trailer row per page.

    The trailer row contains the page's ``n_records`` and a null ``posicao``.
    """
    page_cols = ["ano_mes", "pagina", "state"]
    is_record = F.col("record").isNotNull()
    records_with_trailer = F.array_append("records", F.lit(None))
    return (
        parse_pages(ensure_parallelism(pages, "pagina"), fields, json_keys)
        .select(
            *page_cols,
            F.posexplode_outer(records_with_trailer).alias("place", "record"),
        )
        .select(
            *page_cols,
            F.when(~is_record, F.col("place")).alias("n_records"),
            F.when(is_record, F.col("place")).alias("posicao"),
            "record.*",
        )
    )


def extract_records(exploded: DataFrame) -> DataFrame:
    return exploded.filter(F.col("posicao").isNotNull()).drop("state", "n_records")


def extract_skipped_pages(exploded: DataFrame) -> DataFrame:
    """Return the invalid pages in :func:`explode_pages` output. Empty pages are not included."""
    is_invalid = F.col("state").isin(STATE_NOT_RECORDS, STATE_UNREADABLE)
    return exploded.filter(is_invalid).select("ano_mes", "pagina", "state")


def page_records(
    pages: DataFrame,
    fields: Collection[str] | None = None,
    json_keys: JsonKeys | None = None,
) -> DataFrame:
    """Return the records of all valid pages, with ``ano_mes``, ``pagina`` and ``posicao``."""
    # A non-outer explode would make Spark infer a filter that parses every page a second time.
    return extract_records(explode_pages(pages, fields, json_keys))


def page_inventory(pages: DataFrame) -> DataFrame:
    """Return each page's parse state, record count and first record ID."""
    return parse_pages(pages, ["numero_controle"]).select(
        "pagina",
        "ano_mes",
        "state",
        F.coalesce(F.array_size("records"), F.lit(0)).cast("bigint").alias("n_records"),
        F.get("records", 0)["numero_controle"].alias("first_id"),
    )


def filter_latest_months(pages: DataFrame, months: int | None) -> DataFrame:
    """Filter pages to the latest ``months`` months present in the data; ``None`` keeps all."""
    if months is None:
        return pages
    if months < 1:
        raise ValueError(f"months must be at least 1, not {months}")
    latest_months = (
        pages.select("ano_mes").distinct().orderBy(F.desc("ano_mes")).limit(months)
    )
    # Use a literal bound so the filter is pushed down to the scan and prunes older months.
    cutoff_month = latest_months.agg(F.min("ano_mes")).first()[0]
    return pages.filter(F.col("ano_mes") >= F.lit(cutoff_month))
