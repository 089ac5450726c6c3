"""HTTP client for the live paginated API. Requests run on the executors."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from http.client import HTTPException
from time import sleep
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderhouse.runtime.scratch import materialize
from tenderhouse.sources.paged_api import MAX_ATTEMPTS, PAGE_KEY

PAGES_PER_BLOCK = 10_000

ANSWER = pa.schema(
    [
        ("fonte", pa.int64()),
        ("ano_mes", pa.string()),
        ("pagina", pa.int64()),
        ("corpo", pa.string()),
    ]
)


def http_get(url: str, timeout: float) -> tuple[int | None, str | None]:
    """Send a GET request and return its status and body; both are ``None`` without a response."""
    request = Request(url, headers={"Accept": "application/json"})
    try:
        with urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class HttpApi:
    """API client that requests pages with retries and exponential backoff.

    ``endpoints`` maps each ``fonte`` to its URL. At most ``connections`` requests run concurrently
    across the cluster, each followed by a pause. Override ``get`` to add authentication or a
    proxy. This package must be importable on the executors.
    """

    endpoints: Mapping[int, str]
    connections: int = 5
    page_size: int = 500
    max_attempts: int = MAX_ATTEMPTS
    timeout_seconds: float = 180
    back_off_seconds: float = 2
    pause_seconds: float = 0.15
    get: Callable[[str, float], tuple[int | None, str | None]] = http_get

    def fetch(self, page_ranges: DataFrame, pushdown_filter: Column) -> DataFrame:
        # Generate page numbers in blocks to bound the array size for very large months.
        block_start = F.explode(
            F.sequence("first_page", "last_page", F.lit(PAGES_PER_BLOCK))
        )
        block_end = F.least(F.col("block") + PAGES_PER_BLOCK - 1, F.col("last_page"))
        first_day = F.to_date("ano_mes", "yyyyMM")
        requests = (
            page_ranges.withColumn("block", block_start)
            .withColumn("pagina", F.explode(F.sequence("block", block_end)))
            .select(
                *PAGE_KEY,
                F.date_format(first_day, "yyyyMMdd").alias("dataInicial"),
                F.date_format(F.last_day(first_day), "yyyyMMdd").alias("dataFinal"),
            )
            .repartition(self.connections, *PAGE_KEY)
        )
        schema = "fonte bigint, ano_mes string, pagina bigint, corpo string"
        # Materialize immediately, since recomputing the DataFrame would repeat the API calls.
        return materialize(requests.mapInArrow(self._answer_all, schema))

    def _answer_all(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                body = self.request_page(request)
                if body is not None:
                    yield pa.RecordBatch.from_pylist(
                        [{**request, "corpo": body}], ANSWER
                    )
                sleep(self.pause_seconds)

    def request_page(self, request: Mapping) -> str | None:
        """Return the first successful response body, or ``None`` if every attempt fails."""
        endpoint = self.endpoints[request["fonte"]]
        query = {name: request[name] for name in ("dataInicial", "dataFinal", "pagina")}
        separator = "&" if "?" in endpoint else "?"
        url = (
            endpoint + separator + urlencode({**query, "tamanhoPagina": self.page_size})
        )
        for attempt in range(self.max_attempts):
            if attempt:
                sleep(self.back_off_seconds * 2 ** (attempt - 1))
            status, body = self.get(url, self.timeout_seconds)
            if status is not None and 200 <= status < 300:
                return body or ""
        return None
