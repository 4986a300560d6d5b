"""The four stages of the daily batch and the whole run.

Each stage reads the stored tables it needs, writes its outputs through the
versioned store (so a failed step leaves every table as it was), and ends
with a gate that stops the run when its check fails.  Alerts only report.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators import alerts, dimensions, marts, quality, staging
from ledgerflow.operators.fact import LoadAudit, enrich, transform_transactions
from ledgerflow.plans.inputs import Inputs
from ledgerflow.schemas import TXN_FIELDS
from ledgerflow.session import counting_session
from ledgerflow.sources import feeds
from ledgerflow.sources.store import Warehouse

log = logging.getLogger(__name__)

STAGING = "staging.raw_transactions"
DIM_CUSTOMER = "warehouse.dim_customer"
DIM_CATEGORY = "warehouse.dim_category"
FACT = "warehouse.fact_transactions"
DAILY = "mart.daily_spend_by_category"
MONTHLY = "mart.monthly_txn_volume"
STORED_TABLES = [STAGING, DIM_CUSTOMER, DIM_CATEGORY, FACT, DAILY, MONTHLY]


def store_currency_breakdown(wh: Warehouse, fact: DataFrame) -> DataFrame:
    """Store the fact's rows per currency text, of which there may be any number."""
    stored = wh.replace("monitor.currency_breakdown", quality.currency_breakdown(fact))
    log.info("currencies in the fact: %d", stored.count())
    return stored


@dataclass
class DailyBatch:
    """One day's run over landed ``inputs`` into the warehouse ``wh``.

    ``export_dir`` receives the two CSV reports; each run has its own.
    """

    inputs: Inputs
    wh: Warehouse
    export_dir: str

    @property
    def spark(self):
        return self.inputs.spark

    # ---- setup ------------------------------------------------------------

    def setup(self) -> DataFrame:
        """Create missing layers and tables, then add the standard categories."""
        listing = self.wh.create_tables()
        stored = self.wh.read(DIM_CATEGORY)
        self.wh.replace(DIM_CATEGORY, dimensions.seed_categories(self.spark, stored))
        return listing

    def adopt_stored_state(self) -> None:
        """Take the landed dimensions as the warehouse's stored state before the run."""
        self.wh.replace(DIM_CUSTOMER, self.inputs.raw("customer_dim"))
        self.wh.replace(DIM_CATEGORY, self.inputs.raw("category_dim"))

    # ---- stages -----------------------------------------------------------

    def ingest(self) -> DataFrame:
        """Check inputs, stage the feed, upsert customers, gate on row counts."""
        i = self.inputs
        i.check()
        batch = i.customer_batch()
        upserted = dimensions.load_customers(self.wh.read(DIM_CUSTOMER), batch, i.run_ts)
        gates = []
        stored = self.wh.replace_checked(
            {STAGING: staging.stage_transactions(i.feed(), i.run_ts), DIM_CUSTOMER: upserted},
            lambda staged, customers: gates.append(quality.enforce(
                quality.validate_row_counts(staged, customers), "validate_row_counts")))
        log.info("staged rows: %d, customer records upserted: %d", stored[STAGING].count(), batch.count())
        return gates[0]

    def staged_feed(self) -> DataFrame:
        """The staging table in landing order, shaped like the landed feed."""
        return self.wh.read(STAGING).select(F.col("id").alias("line_no"), *TXN_FIELDS)

    def build_fact(self, audit: LoadAudit | None = None) -> DataFrame:
        return transform_transactions(enrich(self.staged_feed(), self.inputs.rates()),
                                      self.inputs.run_ts, audit)

    def transform(self) -> DataFrame:
        """Load rates, rebuild the fact from staging, report the audit, gate on size."""
        gates, audit = [], LoadAudit()
        own = counting_session(self.spark)
        load = replace(self, inputs=replace(self.inputs, spark=own), wh=Warehouse(own, self.wh.root, self.wh.named))
        load.wh.replace_checked(
            {FACT: load.build_fact(audit)}, lambda rows: gates.append(quality.enforce(
                quality.validate_transform(rows), "validate_transform")))
        fact = self.wh.read(FACT)
        log.info("transform audit: %s", audit.numbers())
        store_currency_breakdown(self.wh, fact)
        return self.spark.createDataFrame(gates[0].collect(), gates[0].schema)

    def analytics(self) -> DataFrame:
        """Rebuild both marts, export both reports, gate on mart sizes."""
        i = self.inputs
        fact, categories = self.wh.read(FACT), self.wh.read(DIM_CATEGORY)
        gates = []
        stored = self.wh.replace_checked(
            {DAILY: marts.daily_spend_by_category(fact, categories, i.run_ts),
             MONTHLY: marts.monthly_txn_volume(fact, i.run_ts)},
            lambda *rows: gates.append(quality.enforce(quality.validate_analytics(*rows),
                                                       "validate_analytics")))
        daily, monthly = stored[DAILY], stored[MONTHLY]
        marts.export_monthly_volume_report(self.spark, monthly,
                                           f"{self.export_dir}/monthly_volume_report.csv")
        marts.export_top_categories_report(self.spark, daily,
                                           f"{self.export_dir}/top_categories_report.csv")
        quality.report_top_categories(daily)
        return gates[0]

    def alerts(self) -> DataFrame:
        """Evaluate the three rules with their evidence; never fails the run."""
        fact = self.wh.read(FACT)
        for name, df in [
            ("large transactions", alerts.check_large_transactions(fact)),
            ("top large transactions", alerts.top_large_transactions(fact)),
            ("failure rate", alerts.check_failure_rate(fact)),
            ("duplicates", alerts.check_duplicates(fact)),
            ("duplicate samples", alerts.duplicate_samples(fact)),
        ]:
            log.info("%s: %s", name, [r.asDict() for r in df.collect()])
        summary = alerts.alert_summary(fact)
        rows = summary.collect()
        for r in rows:
            log.info("alert %s", r["message"])
        return self.spark.createDataFrame(rows, summary.schema)

    def run_all(self) -> DataFrame:
        """Setup, ingest, transform, analytics and alerts in order; a failed gate stops the run.

        A run that succeeds then removes the rows that it replaced.
        """
        self.setup()
        self.ingest()
        self.transform()
        self.analytics()
        self.alerts()
        self.wh.remove_superseded()
        return self.table_counts()

    def table_counts(self) -> DataFrame:
        return feeds.table_row_counts({t: self.wh.read(t) for t in STORED_TABLES})
