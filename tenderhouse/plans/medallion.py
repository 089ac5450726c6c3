"""End-to-end medallion pipeline from raw pages to the star schema.

Each stage skips the months it has already processed, so rerunning resumes an interrupted pipeline.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderhouse.plans import gold, silver
from tenderhouse.quality.suites import (
    RULE_RESULTS_TABLE,
    TOLERANT_SUITE,
    NoRecordsError,
    validate_pages,
)
from tenderhouse.sources.pages import JsonKeys
from tenderhouse.sources.star import Star
from tenderhouse.sources.store import TableStore

STAGES = ("validation", "silver", "gold")
VALIDATED_PAGES_TABLE = "validated_pages"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MedallionPipeline:
    """Pipeline with one store per stage under ``location`` and stage statuses in ``status``.

    With ``refresh``, late-arriving pages propagate to the look-back months of silver and gold.
    """

    pages: DataFrame
    location: str
    now: datetime
    refresh: bool = False
    json_keys: JsonKeys | None = None

    def store(self, name: str) -> TableStore:
        return TableStore(self.pages.sparkSession, f"{self.location}/{name}")

    def star(self) -> Star:
        return Star.from_store(self.store("gold"))

    def statuses(self) -> dict[str, dict[str, str]]:
        """Return the status of each stage's latest run, which may still be ``running``."""
        store = self.store("status")
        return {stage: store.note(stage) for stage in STAGES if store.note(stage)}

    def run(self, stages: Collection[str] = STAGES) -> None:
        """Run the selected stages in pipeline order."""
        if unknown := set(stages) - set(STAGES):
            raise ValueError(f"unknown stages {sorted(unknown)}; choose from {STAGES}")
        handlers = {
            "validation": self._validate,
            "silver": self._clean,
            "gold": self._load,
        }
        for stage in (stage for stage in STAGES if stage in stages):
            self._record(stage, "running")
            try:
                detail = handlers[stage](self.store(stage))
            except Exception as error:
                self._record(stage, "failed", str(error))
                raise
            self._record(stage, "finished", detail)

    def _record(self, stage: str, status: str, detail: str = "") -> None:
        log.info("%s %s %s", stage, status, detail)
        with self.store("status").update() as update:
            update.note(
                stage, {"status": status, "run": self.now.isoformat(), "detail": detail}
            )

    def _validate(self, store: TableStore) -> str:
        # Fingerprint the metadata to detect already validated pages without reading their content.
        metadata_hash = F.xxhash64(*self.pages.drop("conteudo").columns)
        fingerprint = list(
            self.pages.agg(F.count("*"), F.bit_xor(metadata_hash)).first()
        )
        if store.note(VALIDATED_PAGES_TABLE) != fingerprint:
            try:
                validate_pages(store, self.pages, TOLERANT_SUITE, self.json_keys)
            except NoRecordsError as error:
                return str(error)
            with store.update() as update:
                update.note(VALIDATED_PAGES_TABLE, fingerprint)
        failed_count = store.read(RULE_RESULTS_TABLE).filter("not success").count()
        return f"{failed_count} of {len(TOLERANT_SUITE.rules)} rules failed"

    def _clean(self, store: TableStore) -> str:
        job = silver.refresh_from_pages if self.refresh else silver.resume
        job(store, self.pages, self.now, self.json_keys)
        return f"{len(store.months(silver.SILVER_TABLE))} months stored"

    def _load(self, store: TableStore) -> str:
        # Rejected months also count as processed. Retrying one on a plain restart could change the
        # gold tables, because a later month may since have supplied names for its codes.
        silver_store = self.store("silver")
        processed_months = gold.decided_months(store)
        if (
            self.refresh
            or processed_months is None
            or silver_store.months(silver.SILVER_TABLE) - processed_months
        ):
            job = gold.refresh if self.refresh else gold.load
            job(store, silver.read_stored_silver(silver_store), self.now)
        return f"{len(store.months(gold.FACT_TABLE))} months stored"
