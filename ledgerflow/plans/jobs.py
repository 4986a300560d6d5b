"""One runnable job per query: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds the landed tables as ``<name>.parquet``.  Jobs that store
tables or files write them into a fresh run folder under the session's shared
work folder (see ``ledgerflow.sources.store.work_root``) and return what they
stored, read back.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import alerts, dimensions, fact as fact_ops, insights, marts
from ledgerflow.operators import history, quality, sketches, staging
from ledgerflow.plans import stages
from ledgerflow.plans.inputs import INPUT_TABLES, REQUIRED_FEEDS, Inputs
from ledgerflow.session import counting_session
from ledgerflow.sources import feeds
from ledgerflow.sources.store import Warehouse, new_run_root


log = logging.getLogger(__name__)


def _warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, new_run_root(spark, purpose))


# ---- landed records -------------------------------------------------------

def read_transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed transaction records with their declared columns, text untouched."""
    return Inputs(spark, data_dir).feed()


def parse_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed amount text and its number, or null when unparseable."""
    return staging.parse_amounts(Inputs(spark, data_dir).feed())


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed date text and the date it names, or null."""
    return staging.parse_dates(Inputs(spark, data_dir).feed())


def round_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid landed amount rounded to cents by its exact binary value."""
    return staging.round_amounts(Inputs(spark, data_dir).feed())


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid landed date split into year, month, day and weekday name."""
    return staging.split_dates(Inputs(spark, data_dir).feed())


def convert_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid landed amount converted to USD at its currency's feed rate."""
    i = Inputs(spark, data_dir)
    return staging.convert_to_usd(i.feed(), i.rates())


def flag_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid landed record's USD amount and whether it is over 1000."""
    i = Inputs(spark, data_dir)
    return staging.flag_large(i.feed(), i.rates())


def flag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed record, flagged when its txn_id appeared on an earlier line."""
    return staging.flag_duplicates(Inputs(spark, data_dir).feed())


def reject_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose amount or date does not parse, written to a quarantine table."""
    wh = _warehouse(spark, "quarantine")
    rejected = staging.reject_invalid_rows(Inputs(spark, data_dir).feed())
    return wh.replace("staging.rejected_transactions", rejected)


def staging_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed values longer than their staging column allows."""
    return staging.staging_length_violations(Inputs(spark, data_dir).feed())


def repeated_txn_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions delivered more than once, and which fields disagree."""
    return fact_ops.repeated_txn_conflicts(Inputs(spark, data_dir).feed())


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file, records that arrived over a day after their date."""
    return quality.late_arrival_report(Inputs(spark, data_dir).raw("txn_feed"))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each landed input table."""
    i = Inputs(spark, data_dir)
    return feeds.table_row_counts({name: i.raw(name) for name in INPUT_TABLES})


def validate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence of the three required feeds; fails naming every missing one."""
    i = Inputs(spark, data_dir)
    return feeds.validate_files(spark, {name: i.path(name) for name in REQUIRED_FEEDS})


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging table after replacing it with the landed feed."""
    i = Inputs(spark, data_dir)
    feeds.validate_files(spark, {name: i.path(name) for name in REQUIRED_FEEDS})
    return stage_feed(i, _warehouse(spark, "stage"))


def stage_feed(i: Inputs, wh: Warehouse) -> DataFrame:
    """Replace the staging table with the landed feed in one step."""
    staged = wh.replace("staging.raw_transactions", staging.stage_transactions(i.feed(), i.run_ts))
    log.info("staged rows: %d", staged.count())
    return staged


# ---- rates and dimensions -------------------------------------------------

def load_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One USD rate per currency code, the last listed rate winning."""
    return Inputs(spark, data_dir).rates()


def fx_rate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currencies the rate feed lists more than once, with every rate and the kept one."""
    return feeds.fx_rate_conflicts(Inputs(spark, data_dir).raw("fx_feed"))


def seed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category dimension after adding missing standard codes, as stored."""
    wh = _warehouse(spark, "categories")
    stored = wh.replace("warehouse.dim_category", Inputs(spark, data_dir).categories())
    log.info("category rows: %d", stored.count())
    return stored


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension after upserting the landed batch, as stored."""
    i = Inputs(spark, data_dir)
    wh = _warehouse(spark, "customers")
    stored = wh.replace("warehouse.dim_customer", i.customers())
    log.info("customer records upserted: %d", i.customer_batch().count())
    return stored


def customer_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch customer classified as new, changed or unchanged."""
    i = Inputs(spark, data_dir)
    return dimensions.customer_change_log(i.raw("customer_dim"), i.customer_batch())


def validate_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate after ingest: the stored staging table and customer dimension must hold rows.

    Both tables are written as the staging and customer jobs write them, and
    the gate counts what was stored; an empty one stops the run after both
    counts are logged.
    """
    i = Inputs(spark, data_dir)
    wh = _warehouse(spark, "row_counts")
    staged = wh.replace("staging.raw_transactions", staging.stage_transactions(i.feed(), i.run_ts))
    dim = wh.replace("warehouse.dim_customer", i.customers())
    return quality.enforce(quality.validate_row_counts(staged, dim), "validate_row_counts")


def shared_contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers linked through shared email addresses or phone numbers."""
    from ledgerflow.operators.contacts import shared_contact_clusters as clusters
    return clusters(Inputs(spark, data_dir).customers())


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three layers and six tables, created when absent; lists their columns.

    The dimensions and the daily mart start with what earlier runs left.
    """
    i = Inputs(spark, data_dir)
    return _warehouse(spark, "setup").create_tables({
        stages.DIM_CUSTOMER: i.raw("customer_dim"), stages.DIM_CATEGORY: i.raw("category_dim"),
        stages.DAILY: i.raw("spend_history")})


# ---- the fact ---------------------------------------------------------------

def merge_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered txn_id with its first and last valid delivery."""
    return fact_ops.merge_transactions(Inputs(spark, data_dir).enriched())


def transform_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction fact, replaced in one step and read back."""
    wh, audit, own = _warehouse(spark, "fact"), fact_ops.LoadAudit(), counting_session(spark)
    Warehouse(own, wh.root).replace(stages.FACT, Inputs(own, data_dir).fact(audit))
    log.info("transform audit: %s", audit.numbers())
    return wh.read(stages.FACT)


def transform_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded, repeated and rejected landed records."""
    return fact_ops.transform_audit(Inputs(spark, data_dir).feed())


def fact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, large rows and duplicate-flagged rows of the fact."""
    return quality.fact_profile(Inputs(spark, data_dir).fact())


def currency_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per currency code, largest first."""
    return quality.currency_breakdown(Inputs(spark, data_dir).fact())


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per status value."""
    return quality.status_breakdown(Inputs(spark, data_dir).fact())


def validate_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate after the transform; fails when the fact is empty."""
    f = _stored_fact(Inputs(spark, data_dir))
    stages.store_currency_breakdown(_warehouse(spark, "breakdown"), f)
    return quality.enforce(quality.validate_transform(f), "validate_transform")


def unknown_codes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact code values that no reference list knows."""
    i = Inputs(spark, data_dir)
    return quality.unknown_codes_report(i.fact(), i.rates(), i.categories())


def orphan_customer_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact customers missing from the upserted customer dimension."""
    i = Inputs(spark, data_dir)
    return quality.orphan_customer_transactions(i.fact(), i.customers())


def filter_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful large fact rows (status and large flag set, duplicate flag unset)."""
    f = marts.filter_transactions(Inputs(spark, data_dir).fact(), status="success", is_large=True)
    return f.select("txn_id", "status", "is_large_txn", "is_duplicate", "amount_usd")


def with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact row with the name of its category code."""
    i = Inputs(spark, data_dir)
    return marts.with_category(i.fact(), i.categories()).select(
        "txn_id", "category_code", "category_name")


def _stored_fact(i: Inputs) -> DataFrame:
    """The fact, stored once for jobs that read it several times."""
    return _warehouse(i.spark, "fact").replace("warehouse.fact_transactions", i.fact())


# ---- marts and reports ----------------------------------------------------

def _daily(i: Inputs) -> DataFrame:
    return marts.daily_spend_by_category(i.fact(), i.categories(), i.run_ts)


def _monthly(i: Inputs) -> DataFrame:
    return marts.monthly_txn_volume(i.fact(), i.run_ts)


def _stored_marts(i: Inputs, f: DataFrame) -> tuple[DataFrame, DataFrame]:
    wh = _warehouse(i.spark, "marts")
    return tuple(wh.replace_checked({
        stages.DAILY: marts.daily_spend_by_category(f, i.categories(), i.run_ts),
        stages.MONTHLY: marts.monthly_txn_volume(f, i.run_ts)}).values())


def daily_spend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily spend mart, replaced in one step and read back."""
    wh = _warehouse(spark, "daily")
    stored = wh.replace("mart.daily_spend_by_category", _daily(Inputs(spark, data_dir)))
    log.info("daily spend rows: %d", stored.count())
    return stored


def monthly_txn_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly volume mart, replaced in one step and read back."""
    wh = _warehouse(spark, "monthly")
    stored = wh.replace("mart.monthly_txn_volume", _monthly(Inputs(spark, data_dir)))
    log.info("monthly volume rows: %d", stored.count())
    return stored


def upsert_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily mart after merging today's rows into it."""
    return _merged_mart(spark, data_dir)[0]


def _merged_mart(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(the stored daily mart with today's rows merged in, today's rows)."""
    i = Inputs(spark, data_dir)
    wh = _warehouse(spark, "upsert")
    wh.replace("mart.daily_spend_by_category", i.raw("spend_history"))
    today = marts.daily_spend_rows(i.fact(), i.categories(), i.run_ts)
    today = wh.replace("batch.daily_spend", today)
    merged = dimensions.upsert_mart(wh.read("mart.daily_spend_by_category"), today, i.run_ts)
    return wh.replace("mart.daily_spend_by_category", merged), today


def spend_volume_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day and category's spend against the weeks before; unusual days are logged."""
    merged, today = _merged_mart(spark, data_dir)
    gate = _warehouse(spark, "volume").replace("monitor.spend_volume", quality.spend_volume_gate(today, merged))
    # At most a row for each category and day of the calendar.
    for row in gate.filter("not passed").collect():
        log.warning("unusual spend: %s", row.asDict())
    return gate


def monthly_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly report CSV, written and read back, in calendar order."""
    root = new_run_root(spark, "reports")
    return marts.export_monthly_volume_report(
        spark, _monthly(Inputs(spark, data_dir)), f"{root}/monthly_volume_report.csv")


def top_categories_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category report CSV, written and read back, largest spend first."""
    root = new_run_root(spark, "reports")
    return marts.export_top_categories_report(
        spark, _daily(Inputs(spark, data_dir)), f"{root}/top_categories_report.csv")


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three categories with the highest successful spend."""
    return marts.top_categories(_daily(Inputs(spark, data_dir)))


def validate_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate after analytics; fails when either mart is empty."""
    i = Inputs(spark, data_dir)
    daily, monthly = _stored_marts(i, _stored_fact(i))
    gate = quality.enforce(quality.validate_analytics(daily, monthly), "validate_analytics")
    quality.report_top_categories(daily)
    return gate


def reconcile_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both marts checked against the successful fact rows."""
    i = Inputs(spark, data_dir)
    f = _stored_fact(i)
    return quality.reconcile_marts(f, *_stored_marts(i, f))


# ---- alerts -----------------------------------------------------------------

def check_large_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large-transaction count and alert."""
    return alerts.check_large_transactions(Inputs(spark, data_dir).fact())


def check_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure and pending rates and the failure alert."""
    return alerts.check_failure_rate(Inputs(spark, data_dir).fact())


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate-flagged count and alert."""
    return alerts.check_duplicates(Inputs(spark, data_dir).fact())


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three alert rules and overall health."""
    return alerts.alert_summary(Inputs(spark, data_dir).fact())


def top_large_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest successful large transactions."""
    return alerts.top_large_transactions(Inputs(spark, data_dir).fact())


def duplicate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five duplicate-flagged fact rows."""
    return alerts.duplicate_samples(Inputs(spark, data_dir).fact())


# ---- analysis ---------------------------------------------------------------

def account_daily_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and day: successful credits, debits and net flow."""
    return insights.account_daily_net_flow(Inputs(spark, data_dir).fact())


def merchant_ranking_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five merchants by successful spend in each category."""
    return insights.merchant_ranking_by_category(Inputs(spark, data_dir).fact())


def channel_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and channel: outcomes and successful USD."""
    return insights.channel_mix_by_month(Inputs(spark, data_dir).fact())


def weekday_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful spend per weekday and category."""
    return insights.weekday_spend_profile(Inputs(spark, data_dir).fact())


def spend_rollup_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful spend rolled up from category to group to total."""
    i = Inputs(spark, data_dir)
    return insights.spend_rollup_by_group(i.fact(), i.categories())


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's successful USD total against the previous month's."""
    return insights.month_over_month_growth(_monthly(Inputs(spark, data_dir)))


def category_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of the month's successful USD spend."""
    return insights.category_share_by_month(Inputs(spark, data_dir).fact())


def cumulative_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month- and year-to-date successful USD per day."""
    return insights.cumulative_daily_spend(Inputs(spark, data_dir).fact())


def rolling_7day_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and active day, successful USD over the last seven days."""
    return insights.rolling_7day_customer_spend(Inputs(spark, data_dir).fact())


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts without a successful transaction in the 90 days before 2024-12-31."""
    return insights.dormant_accounts(Inputs(spark, data_dir).fact())


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful transactions over three deviations above their category mean."""
    return insights.amount_outliers(_stored_fact(Inputs(spark, data_dir)))


def customer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: successful activity and name from the upserted dimension."""
    i = Inputs(spark, data_dir)
    return insights.customer_spend_summary(i.fact(), i.customers())


def spend_by_account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful spend per month and customer account type."""
    i = Inputs(spark, data_dir)
    return insights.spend_by_account_type(i.fact(), i.customers())


def currency_exposure_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful spend per month and original currency, in both units."""
    return insights.currency_exposure_by_month(Inputs(spark, data_dir).fact())


def approx_monthly_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per month."""
    return sketches.approx_monthly_distinct_customers(Inputs(spark, data_dir).fact())


def distinct_customers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per quarter and year, from sketches stored beside the monthly mart."""
    i, wh = Inputs(spark, data_dir), _warehouse(spark, "customer_sketches")
    f = _stored_fact(i)
    wh.replace_checked({stages.MONTHLY: marts.monthly_txn_volume(f, i.run_ts),
                        "mart.monthly_customers": sketches.monthly_customer_sketches(f)})
    return sketches.distinct_customers_by_period(wh.read("mart.monthly_customers"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile USD amounts per category."""
    return sketches.approx_amount_quantiles(Inputs(spark, data_dir).fact())


def approx_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants with at least one percent of successful transactions."""
    return sketches.approx_top_merchants(Inputs(spark, data_dir).fact())


def failure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure probability of every fact row from a model trained on settled rows."""
    from ledgerflow.operators.risk import failure_risk_model as model
    return model(Inputs(spark, data_dir).fact())


def suspected_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases that were probably charged twice under different transaction ids."""
    return insights.suspected_double_charges(Inputs(spark, data_dir).fact())


def double_charges_across_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases that were probably charged twice with the merchant spelled differently."""
    return insights.double_charges_across_spellings(_stored_fact(Inputs(spark, data_dir)))


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first month stay active, and what they spend."""
    return insights.customer_retention_cohorts(Inputs(spark, data_dir).fact())


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late and corrected deliveries changed each month's spend after it closed."""
    i = Inputs(spark, data_dir)
    feed = feeds.read_transaction_feed(i.raw("txn_feed"), "received_at")
    return history.month_close_restatement(fact_ops.enrich(feed, i.rates()), i.run_ts)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each customer's attributes, as stored."""
    i = Inputs(spark, data_dir)
    batch = feeds.read_customer_feed(i.raw("customer_feed"), "received_at")
    return _warehouse(spark, "history").replace(
        "warehouse.customer_history", history.customer_history(i.raw("customer_dim"), batch))


def customer_as_of_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with the customer attributes that were valid on its date."""
    return history.customer_as_of_transaction(
        _stored_fact(Inputs(spark, data_dir)), customer_history(spark, data_dir))


# ---- stages -----------------------------------------------------------------

def new_batch(spark: SparkSession, data_dir: str, purpose: str) -> stages.DailyBatch:
    """A daily batch with a warehouse of its own that holds the landed dimensions."""
    root = new_run_root(spark, purpose)
    batch = stages.DailyBatch(Inputs(spark, data_dir), Warehouse(spark, f"{root}/warehouse"),
                              f"{root}/exports")
    batch.wh.create_tables()
    batch.adopt_stored_state()
    return batch


def ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest stage: input check, staging, customer upsert and row-count gate."""
    return new_batch(spark, data_dir, "ingest").ingest()


def transform_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transform stage over freshly staged rows; returns its gate row."""
    b = new_batch(spark, data_dir, "transform")
    b.wh.replace(stages.STAGING, staging.stage_transactions(b.inputs.feed(), b.inputs.run_ts))
    return b.transform()


def analytics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analytics stage over a freshly built fact; returns its gate rows."""
    b = new_batch(spark, data_dir, "analytics")
    b.setup()
    b.wh.replace(stages.FACT, b.inputs.fact())
    return b.analytics()


def alert_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert stage over a freshly built fact; returns the alert summary."""
    b = new_batch(spark, data_dir, "alert")
    b.wh.replace(stages.FACT, b.inputs.fact())
    return b.alerts()


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole daily batch; returns the row count of every stored table."""
    return new_batch(spark, data_dir, "daily").run_all()


def profile_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, missing and distinct values of every stored column after the daily run."""
    b = new_batch(spark, data_dir, "profile")
    b.run_all()
    profiles = [quality.profile_table(name, spark.table(name)) for name in b.wh.name_tables()]
    return reduce(DataFrame.unionByName, profiles)


def restore_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key check of an earlier run's tables, of which those that pass are loaded."""
    i, wh = Inputs(spark, data_dir), _warehouse(spark, "restore")
    report = wh.restore({stages.DIM_CUSTOMER: i.raw("customer_dim"), stages.DIM_CATEGORY: i.raw("category_dim"),
                         stages.DAILY: i.raw("spend_history")})
    wh.name_tables()
    return report
