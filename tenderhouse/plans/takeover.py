"""Import monthly manifests from a legacy landing zone to avoid downloading the same data again.

<legacy folder>/<fonte>/2024_01/_manifesto.json
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderhouse.functions.numbers import null_to_zero, read_integer
from tenderhouse.functions.strict_json import parse_json
from tenderhouse.plans.bronze import (
    STATUS_COMPLETE,
    MANIFEST_TABLE,
    STORED_MANIFEST_SCHEMA,
    in_look_back_window,
)
from tenderhouse.runtime.frames import strings_to_df, union
from tenderhouse.runtime.scratch import materialize, scratch_scope
from tenderhouse.schemas import MANIFEST_SCHEMA, TEXT, columns
from tenderhouse.sources.files import read_file_text, list_files
from tenderhouse.sources.paged_api import SOURCE_MONTH_KEY
from tenderhouse.sources.store import TableStore

TAKEOVER_REPORT_TABLE = "takeover_report"
MANIFEST_PATH_PATTERN = r"\A(?:(-?[0-9]+)/)?([0-9]{4})_([0-9]{2})/_manifesto\.json\z"
COUNT_COLUMNS = ("total_paginas", "total_registros", "paginas_vazias")


def read_manifest_files(
    spark: SparkSession, location: str, default_source: int = 1
) -> DataFrame:
    """Return each manifest file's ``path``, month and ``state``, plus its values if ``adopted``.

    A file is ``unreadable`` unless it is one JSON object, and ``incomplete`` unless its status is
    exactly ``ok``. Month folders directly under ``location`` are assigned to ``default_source``.
    """
    source, year, month = (
        F.regexp_extract("path", MANIFEST_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    json_schema = columns(
        **dict.fromkeys(["status", *COUNT_COLUMNS, "data_coleta"], TEXT)
    )
    manifest = F.col("manifest")
    is_complete = manifest["status"] == STATUS_COMPLETE
    state = F.when(manifest.isNull(), "unreadable").when(is_complete, "adopted")
    return (
        list_files(strings_to_df(spark, "folder", [""]), location)
        .filter(F.col("path").rlike(MANIFEST_PATH_PATTERN))
        .withColumn("text", read_file_text(spark, location))
        .withColumn("manifest", parse_json(F.col("text"), json_schema))
        .select(
            "path",
            F.when(source == "", default_source)
            .otherwise(source.try_cast("bigint"))
            .alias("fonte"),
            F.concat(year, month).alias("ano_mes"),
            state.otherwise("incomplete").alias("state"),
            *[
                F.when(is_complete, null_to_zero(read_integer(manifest[c]))).alias(c)
                for c in COUNT_COLUMNS
            ],
            F.when(is_complete, manifest["data_coleta"]).alias("data_coleta"),
        )
    )


def take_over(
    store: TableStore, location: str, today: date, default_source: int = 1
) -> DataFrame:
    """Import the complete manifests in ``location`` into the bronze ``store``.

    The source files are not modified. Months already complete in the store keep their manifests,
    so the import is idempotent. Returns the stored per-file report, with the ``next_step`` each
    file implies for its month: ``download``, ``recheck`` in the look-back window, or ``skip``.
    """
    is_adopted = F.col("state") == "adopted"
    next_step = (
        F.when(~is_adopted, "download")
        .when(in_look_back_window(today), "recheck")
        .otherwise("skip")
    )
    with scratch_scope(), store.update() as update:
        files = materialize(read_manifest_files(store.spark, location, default_source))
        stored = store.read(MANIFEST_TABLE, STORED_MANIFEST_SCHEMA)
        new_manifests = (
            files.filter(is_adopted)
            .join(
                stored.filter(F.col("status") == STATUS_COMPLETE),
                SOURCE_MONTH_KEY,
                "left_anti",
            )
            .withColumn("status", F.lit(STATUS_COMPLETE))
            .select(*MANIFEST_SCHEMA.names)
        )
        if not new_manifests.isEmpty():
            unchanged = stored.join(
                new_manifests.select(*SOURCE_MONTH_KEY), SOURCE_MONTH_KEY, "left_anti"
            )
            update.replace(MANIFEST_TABLE, union([unchanged, new_manifests]))
        update.replace(TAKEOVER_REPORT_TABLE, files.withColumn("next_step", next_step))
    return store.read(TAKEOVER_REPORT_TABLE)
