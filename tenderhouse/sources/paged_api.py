"""Download monthly data from a paginated API, keeping only complete months.

Each source system (``fonte``) is paginated by month, and page 1 reports the month's page count.
A download therefore has two phases, each parallelized across pages: fetch all first pages, then
fetch the remaining pages.
"""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderhouse.functions.json_text import split_json_array, extract_object_fields
from tenderhouse.functions.numbers import null_to_zero, read_integer
from tenderhouse.functions.text import is_blank
from tenderhouse.operators.joins import lookup_join
from tenderhouse.operators.ranking import deduplicate_by_key
from tenderhouse.runtime.frames import union
from tenderhouse.runtime.scratch import materialize
from tenderhouse.sources.pages import JsonKeys, parse_record

MAX_ATTEMPTS = 5
SOURCE_MONTH_KEY = ["fonte", "ano_mes"]
PAGE_KEY = [*SOURCE_MONTH_KEY, "pagina"]


class PagedApi(Protocol):
    """Interface for fetching page responses from a live service or a request log."""

    def fetch(self, page_ranges: DataFrame, pushdown_filter: Column) -> DataFrame:
        """Request pages ``first_page`` to ``last_page`` for each ``fonte`` and ``ano_mes``.

        Returns ``fonte``, ``ano_mes``, ``pagina`` and the response body ``corpo`` for every page
        fetched within the attempt limit. ``pushdown_filter`` is a predicate on ``ano_mes`` and
        ``pagina`` that all these pages satisfy; it can be used to prune scans of stored responses.
        """


@dataclass(frozen=True)
class RecordedApi:
    """API client that replays a request log, using each page's first successful response."""

    log: DataFrame
    max_attempts: int = MAX_ATTEMPTS

    def months(self) -> DataFrame:
        return self.log.select(*SOURCE_MONTH_KEY).distinct()

    def fetch(self, page_ranges: DataFrame, pushdown_filter: Column) -> DataFrame:
        successes = self.log.filter(pushdown_filter).filter(
            F.col("http_status").between(200, 299)
            & (F.col("tentativa") <= self.max_attempts)
        )
        requested = lookup_join(
            successes, page_ranges, SOURCE_MONTH_KEY, "inner", row_key="pagina"
        ).filter(F.col("pagina").between(F.col("first_page"), F.col("last_page")))
        return deduplicate_by_key(requested, PAGE_KEY, ["tentativa"]).select(
            *PAGE_KEY, "corpo"
        )


def _request_pages(
    api: PagedApi,
    months: DataFrame,
    first_page: int,
    last_page: Column,
    pushdown_filter: Column,
) -> DataFrame:
    """Fetch pages and parse their envelopes. A body without a ``data`` array is an empty page."""
    page_ranges = months.select(
        *SOURCE_MONTH_KEY,
        F.lit(first_page).cast("bigint").alias("first_page"),
        last_page.cast("bigint").alias("last_page"),
    ).filter(F.col("first_page") <= F.col("last_page"))
    envelope = extract_object_fields(
        F.col("corpo"), "data", ["totalPaginas", "totalRegistros"]
    )
    return (
        api.fetch(page_ranges, pushdown_filter)
        .withColumn("envelope", envelope)
        .select(
            *PAGE_KEY,
            F.col("envelope").isNotNull().alias("is_object"),
            (F.col("envelope").isNull() & is_blank("corpo")).alias("is_blank"),
            null_to_zero(read_integer("envelope.totalPaginas")).alias("api_paginas"),
            null_to_zero(read_integer("envelope.totalRegistros")).alias(
                "api_registros"
            ),
            F.coalesce("envelope.data", F.lit("[]")).alias("conteudo"),
            null_to_zero("envelope.length").alias("n_records"),
        )
    )


def _in_months(selected_months: Collection[str] | None) -> Column:
    return (
        F.lit(True)
        if selected_months is None
        else F.col("ano_mes").isin(*selected_months)
    )


def fetch_first_pages(
    api: PagedApi, months: DataFrame, selected_months: Collection[str] | None = None
) -> DataFrame:
    """Fetch page 1 of each month, including its ``api_paginas`` and ``api_registros`` totals.

    Months whose request fails are omitted. ``selected_months`` restricts the requests to the
    given ``ano_mes`` values.
    """
    pushdown_filter = _in_months(selected_months) & (F.col("pagina") == 1)
    return _request_pages(
        api, months.filter(_in_months(selected_months)), 1, F.lit(1), pushdown_filter
    )


@dataclass(frozen=True)
class DownloadResult:
    """Downloaded pages and monthly totals. Both DataFrames cover complete months only.

    ``months`` contains ``total_paginas``, ``total_registros`` and ``paginas_vazias``. ``pages``
    contains the record array ``conteudo`` for each month's first page and later non-empty pages.
    """

    months: DataFrame
    pages: DataFrame

    def records(self, json_keys: JsonKeys | None = None) -> DataFrame:
        """Return one row per record with its position, three identifying fields and raw JSON."""
        fields = ["numero_controle", "orgao_entidade", "data_publicacao"]
        elements = F.posexplode(split_json_array("conteudo")).alias(
            "posicao", "registro"
        )
        return (
            self.pages.select(*PAGE_KEY, elements)
            .withColumn("record", parse_record(F.col("registro"), fields, json_keys))
            .select(
                *PAGE_KEY,
                "posicao",
                "record.numero_controle",
                F.col("record.orgao_entidade.cnpj").alias("orgao_cnpj"),
                "record.data_publicacao",
                "registro",
            )
        )


def fetch_all_pages(
    api: PagedApi,
    first_pages: DataFrame,
    selected_months: Collection[str] | None = None,
) -> DataFrame:
    """Fetch each month's remaining pages and union them with the valid first pages.

    ``first_pages`` is the materialized output of :func:`fetch_first_pages` for the same
    ``selected_months``. A malformed first page has no page count and is dropped. A blank one
    indicates a month with no contracts.
    """
    page_count = F.col("api_paginas")
    first_pages = first_pages.filter(F.col("is_object") | F.col("is_blank")).select(
        *PAGE_KEY,
        "api_paginas",
        F.when(page_count >= 1, F.col("conteudo")).otherwise("[]").alias("conteudo"),
        F.when(page_count >= 1, F.col("n_records")).otherwise(0).alias("n_records"),
    )
    remaining_pages = _request_pages(
        api,
        first_pages,
        2,
        page_count,
        _in_months(selected_months) & (F.col("pagina") > 1),
    )
    return union(
        [first_pages, remaining_pages.select(*PAGE_KEY, "conteudo", "n_records")]
    )


def should_store_page() -> Column:
    """Return a predicate for page 1 and all non-empty pages. Later empty pages are only counted."""
    return (F.col("pagina") == 1) | (F.col("n_records") > 0)


def complete_months(pages: DataFrame) -> DataFrame:
    """Aggregate :func:`fetch_all_pages` output into totals for months with no missing pages."""
    return (
        pages.groupBy(*SOURCE_MONTH_KEY)
        .agg(
            F.max("api_paginas").alias("total_paginas"),
            F.sum("n_records").alias("total_registros"),
            F.count_if(~should_store_page()).alias("paginas_vazias"),
            F.count("*").alias("answered"),
        )
        .filter(F.col("answered") >= F.col("total_paginas"))
        .drop("answered")
    )


def download(api: PagedApi, months: DataFrame) -> DownloadResult:
    """Download ``months`` to scratch space and return the complete ones."""
    pages = materialize(
        fetch_all_pages(api, materialize(fetch_first_pages(api, months)))
    )
    months = materialize(complete_months(pages))
    pages_to_store = pages.filter(should_store_page()).select(*PAGE_KEY, "conteudo")
    complete_month_pages = lookup_join(
        pages_to_store,
        months.select(*SOURCE_MONTH_KEY),
        SOURCE_MONTH_KEY,
        "inner",
        "pagina",
    )
    return DownloadResult(months, complete_month_pages)
