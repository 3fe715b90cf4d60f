"""Ready-to-run jobs over a folder of the shop's Parquet tables.

Each job takes a SparkSession and the folder holding ``summary.parquet``,
``product.parquet`` and the other tables, and returns a DataFrame. Jobs whose
result is a warehouse table also write it (replacing the previous version)
under ``shopflow.session.output_dir`` and return what was written.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.alloys import conform_alloy
from shopflow.functions.keys import surrogate_key
from shopflow.functions.prices import parse_price, parse_price_locale_aware
from shopflow.operators import catalog, cleaning, currency, options, profiling
from shopflow.operators.options import cart_lines
from shopflow.plans import cleaning_job, crawl, daily_fact, dimensions, facts, key_checks, reports, visitors, warehouse
from shopflow.session import checkpoint_dir, cut_lineage, output_dir
from shopflow.sources import event_log, tables
from shopflow.sources.sinks import write_table
from shopflow.sources.tables import SCHEMAS, read_table
from shopflow.streaming import cleaning as cleaning_stream
from shopflow.streaming import sales as sales_stream


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _run_key(tables_dir: str) -> str:
    """A short, stable name for the input folder, so state kept for one set
    of tables never mixes with another's."""
    return hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def _out(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where a job writes its table: under the output folder, in a folder
    named for the input tables, so runs over different inputs never share
    (or overwrite) each other's output."""
    return f"{output_dir(spark)}/tables/{_run_key(tables_dir)}/{name}"


def _store(spark: SparkSession, tables_dir: str, name: str, df: DataFrame) -> DataFrame:
    return write_table(df, _out(spark, tables_dir, name))


# ---- shared transforms -------------------------------------------------------

def event_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every top-level option element of every event."""
    return options.event_options(_table(spark, tables_dir, "summary"))


def cart_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every option of every cart line of every event."""
    return options.cart_options(_table(spark, tables_dir, "summary"))


def _price_rows(spark: SparkSession, tables_dir: str, parser) -> DataFrame:
    lines = cart_lines(_table(spark, tables_dir, "summary"))
    return lines.select(
        "time_stamp", "ip", "line_pos", F.col("price").alias("price_text"),
        parser("price").cast("double").alias("price"),
    )


def normalize_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cart line's price text read by the shop's fixed rule."""
    return _price_rows(spark, tables_dir, parse_price)


def normalize_prices_locale_aware(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cart line's price text read with the last separator as decimal
    mark only when one or two digits follow it."""
    return _price_rows(spark, tables_dir, parse_price_locale_aware)


def normalize_alloys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct alloy code seen in events and carts with its display
    name."""
    summary = _table(spark, tables_dir, "summary")
    tops = options.event_options(summary)
    wide = tops.select(F.col("alloy").alias("alloy_code"))
    labelled = tops.where(F.col("option_label") == "alloy").select(F.col("value_label").alias("alloy_code"))
    cart = options.cart_options(summary).where(F.col("option_label") == "alloy").select(
        F.col("value_label").alias("alloy_code"))
    codes = wide.unionByName(labelled).unionByName(cart).distinct()
    return codes.select("alloy_code", conform_alloy("alloy_code").alias("alloy_name"))


def pivot_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alloy, diamond, pearl and stone values per event grain."""
    return options.pivot_options(_table(spark, tables_dir, "summary"))


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct visitor IP with its location key."""
    ips = _table(spark, tables_dir, "summary").select("ip").distinct()
    return ips.select("ip", surrogate_key("ip").alias("location_key"))


def convert_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every checkout cart line priced in US dollars."""
    return currency.convert_currency(_table(spark, tables_dir, "summary"),
                                     _table(spark, tables_dir, "currency_exchange"))


# ---- dimensions --------------------------------------------------------------

def dim_alloy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store(spark, tables_dir, "dim_alloy", dimensions.dim_alloy(_table(spark, tables_dir, "summary")))


def dim_diamond(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store(spark, tables_dir, "dim_diamond", dimensions.dim_diamond(_table(spark, tables_dir, "summary")))


def dim_pearl(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store(spark, tables_dir, "dim_pearl", dimensions.dim_pearl(_table(spark, tables_dir, "summary")))


def dim_stone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store(spark, tables_dir, "dim_stone", dimensions.dim_stone(_table(spark, tables_dir, "summary")))


def dim_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store(spark, tables_dir, "dim_shape", dimensions.dim_shape(_table(spark, tables_dir, "summary")))


def dim_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store(spark, tables_dir, "dim_quality", dimensions.dim_quality(_table(spark, tables_dir, "summary")))


def dim_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store(spark, tables_dir, "dim_collection", dimensions.dim_collection(_table(spark, tables_dir, "summary")))


def dim_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store(spark, tables_dir, "dim_category", dimensions.dim_category(_table(spark, tables_dir, "product")))


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store(spark, tables_dir, "dim_product", dimensions.dim_product(
        _table(spark, tables_dir, "summary"), _table(spark, tables_dir, "product")))


def dim_product_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store(spark, tables_dir, "dim_product_unique", dimensions.dim_product(
        _table(spark, tables_dir, "summary"), _table(spark, tables_dir, "product"), unique=True))


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store(spark, tables_dir, "dim_location", dimensions.dim_location(_table(spark, tables_dir, "location")))


def dim_location_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store(spark, tables_dir, "dim_location_unique",
                  dimensions.dim_location(_table(spark, tables_dir, "location"), unique=True))


def dim_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store(spark, tables_dir, "dim_timestamp", dimensions.dim_timestamp(_table(spark, tables_dir, "summary")))


def conflicting_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IPs whose geography rows disagree."""
    return dimensions.conflicting_locations(_table(spark, tables_dir, "location"))


# ---- facts -------------------------------------------------------------------

def fact_checkout_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store(spark, tables_dir, "fact_checkout_success", facts.fact_checkout_success(
        _table(spark, tables_dir, "summary"), _table(spark, tables_dir, "currency_exchange")))


def fact_checkout_keep_optionless(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store(spark, tables_dir, "fact_checkout_keep_optionless", facts.fact_checkout_success(
        _table(spark, tables_dir, "summary"), _table(spark, tables_dir, "currency_exchange"),
        keep_optionless=True))


def fact_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store(spark, tables_dir, "fact_behavior", facts.fact_behavior(_table(spark, tables_dir, "summary")))


# ---- reports -----------------------------------------------------------------

def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.checkout_sales(_table(spark, tables_dir, "summary"),
                                _table(spark, tables_dir, "currency_exchange"))


def sales_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = reports.sales_by_country(
        _sales(spark, tables_dir), dimensions.dim_location(_table(spark, tables_dir, "location")))
    return _store(spark, tables_dir, "sales_by_country", report).orderBy("revenue_rank")


def sales_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = reports.sales_by_product(
        _sales(spark, tables_dir),
        dimensions.dim_product(_table(spark, tables_dir, "summary"), _table(spark, tables_dir, "product")))
    return _store(spark, tables_dir, "sales_by_product", report).orderBy("revenue_rank")


def sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = reports.sales_by_month(_sales(spark, tables_dir))
    return _store(spark, tables_dir, "sales_by_month", report).orderBy("year", "revenue_rank")


def sales_by_alloy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkout revenue per conformed alloy name, ranked."""
    report = reports.sales_by_alloy(_sales(spark, tables_dir),
                                    dimensions.dim_alloy(_table(spark, tables_dir, "summary")))
    return _store(spark, tables_dir, "sales_by_alloy", report).orderBy("revenue_rank")


def sales_by_month_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = _table(spark, tables_dir, "summary")
    report = reports.sales_by_month(_sales(spark, tables_dir), dimensions.dates_with_seconds(summary))
    return report.orderBy("year", "revenue_rank")


def _sales_by_category(spark: SparkSession, tables_dir: str, skip_blank: bool) -> DataFrame:
    summary = _table(spark, tables_dir, "summary")
    product = _table(spark, tables_dir, "product")
    return reports.sales_by_category(
        _sales(spark, tables_dir), dimensions.dim_product(summary, product), dimensions.dim_category(product),
        skip_blank=skip_blank)


def sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = _sales_by_category(spark, tables_dir, skip_blank=False)
    return _store(spark, tables_dir, "sales_by_category", report).orderBy(F.col("total_revenue").desc())


def sales_by_category_skip_blank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sales_by_category(spark, tables_dir, skip_blank=True).orderBy(F.col("total_revenue").desc())


def reconcile_revenue_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each revenue report's total against the checkout fact's total. The
    fact and the product dimension are each computed once and checkpointed,
    then shared by the four reports and the fact total."""
    summary = _table(spark, tables_dir, "summary")
    product = _table(spark, tables_dir, "product")
    sales = cut_lineage(_sales(spark, tables_dir))
    products = cut_lineage(dimensions.dim_product(summary, product))
    exact = {
        "sales_by_country": reports.sales_by_country(
            sales, dimensions.dim_location(_table(spark, tables_dir, "location"))),
        "sales_by_product": reports.sales_by_product(sales, products),
        "sales_by_month": reports.sales_by_month(sales),
        "sales_by_category": reports.sales_by_category(sales, products, dimensions.dim_category(product)),
    }
    return reports.reconcile_revenue_totals(sales, exact)


def sales_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkout revenue by the last campaign before each purchase."""
    return visitors.sales_by_campaign(_table(spark, tables_dir, "summary"),
                                      _table(spark, tables_dir, "currency_exchange"))


def visitor_sessions(spark: SparkSession, tables_dir: str, pause: int = visitors.LONGEST_PAUSE) -> DataFrame:
    """Each visitor's visits, separated by more than ``pause`` seconds."""
    return visitors.visitor_sessions(_table(spark, tables_dir, "summary"), pause)


def product_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers, cart visitors and buyers of each product."""
    return visitors.product_conversion(_table(spark, tables_dir, "summary"))


def check_warehouse_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose keys find no dimension row, or several."""
    summary = _table(spark, tables_dir, "summary")
    times = dimensions.dim_timestamp(summary)
    shared = {
        "location_key": (dimensions.dim_location(_table(spark, tables_dir, "location")), "location_key"),
        "product_key": (dimensions.dim_product(summary, _table(spark, tables_dir, "product")), "product_id"),
        "alloy_key": (dimensions.dim_alloy(summary), "alloy_key"),
        "diamond_key": (dimensions.dim_diamond(summary), "diamond_key"),
    }
    behavior = {
        "date_key": (times, "full_date"), **shared,
        "pearl_key": (dimensions.dim_pearl(summary), "pearl_key"),
        "stone_key": (dimensions.dim_stone(summary), "stone_key"),
    }
    checkout = {"date_key": (times, "date_key"), **shared}
    return key_checks.check_keys(
        {"fact_checkout_success": _sales(spark, tables_dir), "fact_behavior": facts.fact_behavior(summary)},
        {("fact_checkout_success", key): found for key, found in checkout.items()}
        | {("fact_behavior", key): found for key, found in behavior.items()})


# ---- raw event log -----------------------------------------------------------

def _docs(spark: SparkSession, tables_dir: str, with_text: bool = False) -> DataFrame:
    return event_log.read_event_lines(_table(spark, tables_dir, "event_lines"), with_text)


def _doc_text(df: DataFrame) -> DataFrame:
    return df.select("line_id", F.to_json("doc").alias("doc"))


def read_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON document per kept line of the raw log."""
    return _doc_text(_docs(spark, tables_dir))


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, kept, blank and rejected line counts of the raw log."""
    return event_log.ingest_counts(_table(spark, tables_dir, "event_lines"))


def rejected_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of raw lines that are neither blank nor a JSON object."""
    return _store(spark, tables_dir, "rejected_event_lines",
                  event_log.rejected_event_lines(_table(spark, tables_dir, "event_lines")))


def drop_id_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _doc_text(cleaning.drop_fields(_docs(spark, tables_dir)))


def stringify_utm_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _doc_text(cleaning.stringify_fields(_docs(spark, tables_dir, with_text=True)))


def coerce_int_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _doc_text(cleaning.coerce_int_fields(_docs(spark, tables_dir)))


def normalize_local_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _doc_text(cleaning.normalize_local_time(_docs(spark, tables_dir)))


def normalize_cart_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _doc_text(cleaning.normalize_cart_options(_docs(spark, tables_dir)))


def wrap_event_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _doc_text(cleaning.wrap_event_options(_docs(spark, tables_dir)))


def clean_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw log cleaned and typed as the summary table, written (replacing
    the previous output) with its line counts beside it."""
    lines = _table(spark, tables_dir, "event_lines")
    return cleaning_job.clean_event_log(lines, _out(spark, tables_dir, "clean_event_log"),
                                        _out(spark, tables_dir, "clean_event_log_counts"))


def export_summary_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned documents written as UTF-8 JSON lines and read back."""
    return cleaning_job.export_jsonl(_table(spark, tables_dir, "event_lines"),
                                     _out(spark, tables_dir, "summary_jsonl"))


# ---- profiling ---------------------------------------------------------------

def _paths(spark: SparkSession, tables_dir: str, stored: bool = False) -> DataFrame:
    paths = profiling.flatten_paths(event_log.kept_documents(_table(spark, tables_dir, "event_lines")))
    return cut_lineage(paths) if stored else paths


def flatten_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field-path occurrence and list item of the raw documents."""
    return _paths(spark, tables_dir)


def _type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.count_types(_docs(spark, tables_dir, with_text=True))


def profile_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_types(_type_counts(spark, tables_dir))


def profile_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_nulls(_type_counts(spark, tables_dir))


def profile_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_distinct(_paths(spark, tables_dir))


def approx_profile_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_profile_distinct(_paths(spark, tables_dir))


def profile_type_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_type_consistency(_type_counts(spark, tables_dir))


def profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_report(_paths(spark, tables_dir, stored=True))


def profile_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole profiling job: metric CSVs and the combined report as CSV and
    TSV under the output folder; returns the report as written."""
    return profiling.export_profile(_paths(spark, tables_dir, stored=True), _out(spark, tables_dir, "profile"))


# ---- catalog -----------------------------------------------------------------

def sitemap_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.sitemap_locations(_table(spark, tables_dir, "sitemaps"))


def provider_sitemaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.provider_sitemaps(_table(spark, tables_dir, "sitemaps"))


def product_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.product_urls(_table(spark, tables_dir, "sitemaps")).orderBy("index_url", "provider_pos", "pos")


def crawl_frontier(spark: SparkSession, tables_dir: str, start_index: int = 0) -> DataFrame:
    """Product pages still to crawl; ``start_index`` skips the first rows, as
    when a stopped crawl resumes part-way through its list."""
    frontier = catalog.crawl_frontier(_table(spark, tables_dir, "sitemaps"),
                                      _table(spark, tables_dir, "crawl_ledger"), start_index)
    return frontier.orderBy("index_url", "provider_pos", "pos")


def extract_image_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.extract_image_urls(_table(spark, tables_dir, "product_pages"))


def _extracted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.extract_pages(_table(spark, tables_dir, "product_pages"))


def image_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.image_manifest(_extracted(spark, tables_dir), _table(spark, tables_dir, "image_fetches"))


def extract_product_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data-layer items of each fetched page."""
    return catalog.extract_product_items(_table(spark, tables_dir, "product_pages"))


def product_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One crawl record per completed page, written as JSON lines (replacing
    earlier output) and read back."""
    records = catalog.product_records(cut_lineage(_extracted(spark, tables_dir)),
                                      _table(spark, tables_dir, "image_fetches"))
    path = _out(spark, tables_dir, "crawl_records_jsonl")
    records.write.mode("overwrite").json(path)
    return spark.read.schema(catalog.RECORD_SCHEMA).json(path)


def flatten_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawl records flattened into catalog rows, written as JSON lines
    (replacing earlier output) and read back under the catalog schema."""
    rows = catalog.flatten_catalog(product_records(spark, tables_dir))
    path = _out(spark, tables_dir, "catalog_jsonl")
    rows.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return spark.read.schema(SCHEMAS["product"]).json(path)


def crawl_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the crawl has come for every listed product page."""
    return crawl.crawl_status(_table(spark, tables_dir, "sitemaps"), _table(spark, tables_dir, "crawl_ledger"),
                              _table(spark, tables_dir, "product_pages"))


def update_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processed-URL ledger with this run's completed pages. They are
    appended to a table of additions, which later runs read with the ledger."""
    return crawl.update_ledger(_table(spark, tables_dir, "sitemaps"), _table(spark, tables_dir, "product_pages"),
                               _table(spark, tables_dir, "crawl_ledger"),
                               _out(spark, tables_dir, "crawl_ledger_additions"))


def resume_crawl_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After a run that recorded its completed pages, the pages a restart
    must still crawl."""
    frontier = catalog.crawl_frontier(_table(spark, tables_dir, "sitemaps"), update_ledger(spark, tables_dir))
    return frontier.orderBy("index_url", "provider_pos", "pos")


# ---- warehouse, incremental refresh and streams --------------------------------

def load_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads the four warehouse inputs under their declared schemas and tells for
    every column how many values it has, how many couldn't be read and their
    checksum, so that a drifting export is noticed before the warehouse is built."""
    return reduce(DataFrame.unionByName, [
        tables.column_figures(tables.stored_table(spark, tables_dir, name), name) for name in tables.WAREHOUSE_SOURCES])


def materialize_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild every transform and report table under the output folder."""
    return warehouse.materialize_warehouse(tables.load_sources(spark, tables_dir),
                                           _out(spark, tables_dir, "warehouse"))


def build_warehouse_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole chain: clean the event log, extract the catalog from fetched
    pages and rebuild every warehouse table from both."""
    sources = {
        "summary": clean_event_log(spark, tables_dir),
        "product": flatten_catalog(spark, tables_dir),
        "location": _table(spark, tables_dir, "location"),
        "currency_exchange": _table(spark, tables_dir, "currency_exchange"),
    }
    written = warehouse.write_warehouse(sources, _out(spark, tables_dir, "warehouse_from_raw"))
    reported = {"rp_sale_by_country": "sales_by_country", "rp_sale_by_product": "sales_by_product",
                "rp_sale_by_time": "sales_by_month", "rp_sale_by_category": "sales_by_category"}
    return warehouse.table_totals({reported.get(name, name): table for name, table in written.items()})


def refresh_checkout_fact_by_day(spark: SparkSession, tables_dir: str,
                                 dates: Iterable[dt.date | None] | None = None) -> DataFrame:
    """The stored checkout fact after a refresh of the UTC ``dates`` whose events
    changed (None among them: events without a time), or of every date."""
    return daily_fact.refresh_checkout_fact(
        _table(spark, tables_dir, "summary"), _table(spark, tables_dir, "currency_exchange"),
        _out(spark, tables_dir, "checkout_fact_by_day"), dates)


def stream_sales_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country revenue kept current by a checkpointed stream over the
    summary files in ``tables_dir``."""
    key = _run_key(tables_dir)
    return sales_stream.run_sales_by_country(
        spark, tables_dir, _table(spark, tables_dir, "currency_exchange"), _table(spark, tables_dir, "location"),
        _out(spark, tables_dir, "stream_sales_by_country"),
        f"{checkpoint_dir(spark)}/streams/sales_by_country/{key}")


def stream_clean_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned events appended by a checkpointed stream over the raw-log
    files in ``tables_dir``."""
    key = _run_key(tables_dir)
    root = _out(spark, tables_dir, "stream_clean_event_log")
    return cleaning_stream.run_clean_event_log(
        spark, tables_dir, f"{root}/events", f"{root}/counts",
        f"{checkpoint_dir(spark)}/streams/clean_event_log/{key}")
