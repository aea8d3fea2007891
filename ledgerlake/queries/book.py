"""Shared query helpers: a batch dataset built from extracts, fixed run timestamps, and temporary warehouses."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.feeds import BRANCHES, CUSTOMERS, CUSTOMER_FK, TRANSACTIONS, Feed
from ledgerlake.jobs import silver
from ledgerlake.plans import history
from ledgerlake.plans.current import (
    BRANCH_VERSIONING,
    CUSTOMER_VERSIONING,
    TRANSACTION_VERSIONING,
)
from ledgerlake.plans.enrichment import enrich
from ledgerlake.sources.extracts import ExtractReader
from ledgerlake.sources.folders import materialize, create_scratch_folder
from ledgerlake.sources.landing import create_landing_zone
from ledgerlake.sources.warehouse import Warehouse

# Timestamps of the closing runs for H1 and H2 2024. Queries report as of YEAR_END.
MID_YEAR = datetime(2024, 7, 1, 6, tzinfo=timezone.utc)
YEAR_END = datetime(2025, 1, 1, 6, tzinfo=timezone.utc)


class BatchDataset(ExtractReader):
    """An extract reader that also derives the equivalent warehouse tables in a single batch."""

    def silver(self, feed: Feed) -> DataFrame:
        return silver.clean(self.raw_divided(feed), feed)

    def enriched(self) -> DataFrame:
        return enrich(
            self.silver(TRANSACTIONS), self.silver(CUSTOMERS), self.silver(BRANCHES)
        )

    def current_transactions(self, *columns: str) -> DataFrame:
        return TRANSACTION_VERSIONING.current(self.raw_divided(TRANSACTIONS), columns)

    def stored_transactions(self, *columns: str) -> DataFrame:
        """Materialize the ids and given columns of the current transactions, for jobs that scan them repeatedly."""
        return materialize(
            self.current_transactions("transaction_id", CUSTOMER_FK, *columns)
        )

    def current_customers(self) -> DataFrame:
        return CUSTOMER_VERSIONING.current(self.raw_divided(CUSTOMERS))

    def current_branches(self) -> DataFrame:
        return BRANCH_VERSIONING.current(self.raw_divided(BRANCHES))

    def stored_history(self) -> DataFrame:
        return materialize(
            history.build_scd2_versions(
                materialize(history.deduplicate_updates(self.raw_divided(CUSTOMERS)))
            )
        )


@dataclass(frozen=True)
class Sandbox:
    """An empty warehouse with a landing zone and checkpoint directory, scoped to the application's lifetime."""

    warehouse: Warehouse
    landing: str
    checkpoints: str

    @classmethod
    def create(cls, spark: SparkSession, *, with_layers: bool = True) -> Sandbox:
        root = create_scratch_folder(spark)
        warehouse = Warehouse(
            spark, location=f"{root}/tables", prefix=f"sandbox_{uuid.uuid4().hex[:12]}_"
        )
        if with_layers:
            warehouse.create_layers()
        create_landing_zone(spark, f"{root}/landing")
        return cls(warehouse, f"{root}/landing", f"{root}/checkpoints")
