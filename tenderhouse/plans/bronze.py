"""Bronze layer: incrementally ingest raw pages from the paginated API.

A month is complete once it has an ``ok`` manifest. Contracts arrive late, so complete months in
the look-back window have their page count rechecked and are downloaded again if it increased.

    <bronze>/pages/fonte=3/ano_mes=202401/download=<id>/pagina_0001.json

The manifest points to the current download and is committed after its pages are written. A refetch
therefore replaces a month atomically, and pages from an interrupted run are never read.
"""

from collections import deque
from datetime import date, datetime
from functools import partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tenderhouse.functions.dates import months_ago
from tenderhouse.functions.numbers import null_to_zero
from tenderhouse.operators.ranking import with_sequential_id
from tenderhouse.runtime.filesystem import Folder
from tenderhouse.runtime.frames import union
from tenderhouse.runtime.scratch import materialize_with_metrics, scratch_scope, staged
from tenderhouse.runtime.session import run_concurrently
from tenderhouse.schemas import MANIFEST_SCHEMA, TEXT
from tenderhouse.settings import FIRST_YEAR, LOOK_BACK_MONTHS
from tenderhouse.sources.files import write_files_lazily
from tenderhouse.sources.page_files import (
    month_folder,
    list_month_folders,
    page_path,
    read_page_files,
    read_page_folders,
)
from tenderhouse.sources.paged_api import (
    SOURCE_MONTH_KEY,
    PagedApi,
    fetch_all_pages,
    complete_months,
    fetch_first_pages,
    should_store_page,
)
from tenderhouse.sources.store import TableStore
from tenderhouse.sources.tables import open_table

MANIFEST_TABLE = "manifestos"
STORED_MANIFEST_SCHEMA = StructType([*MANIFEST_SCHEMA, StructField("folder", TEXT)])
STATUS_COMPLETE = "ok"

# Landed pages are numbered fonte * PAGES_PER_SOURCE + page, so a month sorts by source, then page.
PAGES_PER_SOURCE = 10**9
MAX_SOURCE_NUMBER = 2**63 // PAGES_PER_SOURCE - 1

MONTHS_PER_COMMIT = 12


def in_look_back_window(today: date) -> Column:
    return F.col("ano_mes") >= months_ago(today, LOOK_BACK_MONTHS)


def _with_manifest(months: DataFrame, manifests_df: DataFrame) -> DataFrame:
    """Add a ``finished`` flag and, for complete months, the manifest's page and record counts."""
    completed_df = manifests_df.filter(F.col("status") == STATUS_COMPLETE).select(
        *SOURCE_MONTH_KEY,
        null_to_zero("total_paginas").alias("manifesto_paginas"),
        null_to_zero("total_registros").alias("manifesto_registros"),
    )
    joined_df = months.join(completed_df, SOURCE_MONTH_KEY, "left")
    return joined_df.withColumn("finished", F.col("manifesto_paginas").isNotNull())


def calendar_months(
    sources_df: DataFrame, today: date, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Generate months from ``first_year`` to ``today`` per ``fonte``, with request date ranges."""
    first_month = date(first_year, 1, 1)
    last_month = date(today.year, today.month, 1)
    if last_month < first_month:
        raise ValueError(f"{today} lies before {first_year}")
    month_starts = F.sequence(
        F.lit(first_month), F.lit(last_month), F.expr("interval 1 month")
    )
    return (
        sources_df.select("fonte")
        .distinct()
        .withColumn("start", F.explode(month_starts))
        .select(
            "fonte",
            F.date_format("start", "yyyyMM").alias("ano_mes"),
            F.date_format("start", "yyyyMMdd").alias("data_inicial"),
            F.date_format(F.last_day("start"), "yyyyMMdd").alias("data_final"),
        )
    )


def pending_months(
    sources_df: DataFrame, manifests_df: DataFrame, today: date
) -> DataFrame:
    """Return the months the next ingestion run must check, with the ``reason`` for each."""
    reason = F.when(~F.col("finished"), "no_manifest").when(
        in_look_back_window(today), "look_back"
    )
    return (
        _with_manifest(calendar_months(sources_df, today), manifests_df)
        .select(*SOURCE_MONTH_KEY, reason.alias("reason"), "data_inicial", "data_final")
        .filter(F.col("reason").isNotNull())
    )


def detect_late_arrivals(
    api: PagedApi, months: DataFrame, manifests_df: DataFrame, today: date
) -> DataFrame:
    """Compare the API's current totals with the manifests.

    ``refetch`` flags incomplete months and look-back months whose page count increased.
    ``missed_growth`` flags months that gained records but are not refetched, because the records
    fit on the last page or arrived after the look-back window.
    """
    responses_df = fetch_first_pages(api, months).filter("is_object")
    totals_df = responses_df.select(*SOURCE_MONTH_KEY, "api_paginas", "api_registros")
    has_new_pages = F.col("api_paginas") > F.col("manifesto_paginas")
    has_new_records = F.col("api_registros") > F.col("manifesto_registros")
    return (
        _with_manifest(totals_df, manifests_df)
        .withColumn(
            "refetch", ~F.col("finished") | (in_look_back_window(today) & has_new_pages)
        )
        .withColumn("missed_growth", ~F.col("refetch") & has_new_records)
        .drop("finished")
    )


def bootstrap_manifests(store: TableStore, location: str) -> None:
    """Initialize a bronze store from existing manifests, unless it already has a manifest table."""
    if MANIFEST_TABLE not in store.tables:
        with store.update() as update:
            update.create(MANIFEST_TABLE, STORED_MANIFEST_SCHEMA)
            update.attach(MANIFEST_TABLE, location)


def ingest(
    store: TableStore,
    api: PagedApi,
    months: DataFrame,
    now: datetime,
    months_per_commit: int = MONTHS_PER_COMMIT,
    compare_records: bool = False,
    waves_at_once: int = 1,
) -> DataFrame:
    """Download the ``months`` (``fonte``, ``ano_mes``) that are missing or stale.

    Returns each month's ``outcome`` (``skipped``, ``failed`` or ``fetched``), with counts for the
    fetched ones. A failed month keeps its previous manifest and is retried on the next run.
    Downloads run in batches of ``months_per_commit`` calendar months, each committed on
    completion to limit the work lost to an interruption. Up to ``waves_at_once`` batches run
    concurrently, and each uses the full connection limit of ``api``. With ``compare_records``,
    a look-back month is also refetched if its last page gained records.
    """
    if min(months_per_commit, waves_at_once) < 1:
        raise ValueError("months_per_commit and waves_at_once must be at least 1")
    manifests_df = store.read(MANIFEST_TABLE, STORED_MANIFEST_SCHEMA)
    plan_df, metrics = materialize_with_metrics(
        _with_manifest(months.select(*SOURCE_MONTH_KEY), manifests_df).withColumn(
            "is_final", F.col("finished") & ~in_look_back_window(now)
        ),
        due=F.sort_array(F.collect_set(F.when(~F.col("is_final"), F.col("ano_mes")))),
    )
    due_months = list(metrics["due"])
    batch_results = []
    months_per_probe = months_per_commit * waves_at_once
    for month_keys in _batch_months(due_months, months_per_probe):
        with staged(
            _probe_months(api, plan_df, month_keys, compare_records)
        ) as first_pages_df:
            batch_results += _ingest_batches(
                store,
                api,
                first_pages_df,
                _batch_months(month_keys, months_per_commit),
                now,
            )

    outcome = (
        F.when(F.col("is_final") | F.col("is_current"), "skipped")
        .when(F.col("total_paginas").isNull(), "failed")
        .otherwise("fetched")
    )
    count_cols = ["total_paginas", "total_registros", "paginas_vazias"]
    results_df = plan_df.join(union(batch_results), SOURCE_MONTH_KEY, "left")
    return results_df.select(*SOURCE_MONTH_KEY, outcome.alias("outcome"), *count_cols)


def _batch_months(months: list[str], batch_size: int) -> list[list[str]]:
    return [
        months[start : start + batch_size]
        for start in range(0, max(len(months), 1), batch_size)
    ]


def _probe_months(
    api: PagedApi, plan_df: DataFrame, month_keys: list[str], compare_records: bool
) -> DataFrame:
    """Fetch page 1 of the given months and flag up-to-date stored downloads as ``is_current``."""
    is_current = F.col("finished") & F.col("api_paginas").between(
        1, F.col("manifesto_paginas")
    )
    if compare_records:
        is_current &= F.col("api_registros") <= F.col("manifesto_registros")
    return (
        fetch_first_pages(api, plan_df.filter(~F.col("is_final")), month_keys)
        .join(plan_df, SOURCE_MONTH_KEY)
        .withColumn("is_current", is_current)
    )


def _ingest_batches(
    store: TableStore,
    api: PagedApi,
    first_pages_df: DataFrame,
    batches: list[list[str]],
    now: datetime,
) -> list[DataFrame]:
    """Ingest ``batches`` concurrently. Batches that finish during a commit share the next one."""
    commit_lock, commit_queue = Lock(), deque()

    def ingest_batch(batch: list[str]) -> DataFrame:
        with scratch_scope() as retain:
            results_df = retain(
                _land_batch(
                    store,
                    api,
                    first_pages_df.filter(F.col("ano_mes").isin(*batch)),
                    batch,
                )
            )
        commit_queue.append(results_df)
        with commit_lock:
            if uncommitted := [
                commit_queue.popleft() for _ in range(len(commit_queue))
            ]:
                _commit_manifests(store, union(uncommitted), now)
        return results_df

    return run_concurrently(
        store.spark, [partial(ingest_batch, batch) for batch in batches]
    )


def _land_batch(
    store: TableStore, api: PagedApi, first_pages_df: DataFrame, batch: list[str]
) -> DataFrame:
    """Write a batch's page files. Successful months have ``is_current`` or ``folder`` set."""
    pages_df = fetch_all_pages(api, first_pages_df.filter(~F.col("is_current")), batch)

    # Write pages directly to their final paths. No manifest ever references a failed download.
    folder = F.format_string(
        f"fonte=%d/%s/download={uuid4().hex[:16]}", "fonte", month_folder()
    )
    path = F.when(should_store_page(), page_path(folder))
    metadata_cols = pages_df.drop("conteudo").columns
    landed_df = write_files_lazily(
        pages_df, f"{store.uri}/pages", path, F.col("conteudo"), metadata_cols
    )
    current_df = first_pages_df.filter("is_current").select(
        *SOURCE_MONTH_KEY, "is_current"
    )
    return union([complete_months(landed_df).withColumn("folder", folder), current_df])


def _commit_manifests(store: TableStore, results_df: DataFrame, now: datetime) -> None:
    """Upsert the manifests of successfully downloaded months."""
    audit_cols = {
        "status": F.lit(STATUS_COMPLETE),
        "data_coleta": F.lit(now.isoformat(timespec="seconds")),
    }
    updates_df = (
        results_df.filter(F.col("folder").isNotNull())
        .drop("is_current")
        .withColumns(audit_cols)
    )
    unchanged_df = store.read(MANIFEST_TABLE, STORED_MANIFEST_SCHEMA).join(
        updates_df, SOURCE_MONTH_KEY, "left_anti"
    )
    store.publish({MANIFEST_TABLE: unchanged_df.unionByName(updates_df)})


def _with_source_number(downloads_df: DataFrame) -> DataFrame:
    """Add ``source_number``: ``fonte``, or its rank if any value would overflow the page number."""
    if downloads_df.filter(
        ~F.col("fonte").between(-MAX_SOURCE_NUMBER, MAX_SOURCE_NUMBER)
    ).isEmpty():
        return downloads_df.withColumn("source_number", F.col("fonte"))
    ranks_df = with_sequential_id(
        downloads_df.select("fonte").distinct(), "source_number", ["fonte"]
    )
    return downloads_df.join(ranks_df, "fonte")


def read_landed_pages(store: TableStore) -> DataFrame:
    """Read the pages of each month's current download for validation and cleaning."""
    downloads_df = store.read(MANIFEST_TABLE).filter(F.col("folder").isNotNull())
    numbered_df = _with_source_number(downloads_df)
    return (
        read_page_folders(numbered_df, f"{store.uri}/pages", ["source_number"])
        .withColumn(
            "pagina", F.col("source_number") * PAGES_PER_SOURCE + F.col("pagina")
        )
        .drop("source_number")
    )


def open_pages(spark: SparkSession, location: str) -> DataFrame:
    """Read pages from a bronze store, a directory of month folders, or a Parquet table."""
    store = TableStore(spark, location)
    if MANIFEST_TABLE in store.tables:
        return read_landed_pages(store)
    month_folders = list_month_folders(spark, location)
    if month_folders and not Folder(spark, f"{location}/{month_folders[0]}").last(
        "*.parquet"
    ):
        return read_page_files(spark, location)
    return open_table(spark, location, "paginas_brutas")
