"""Building and publishing the warehouse in one Spark application.

Layout: ``<target>/<layer>/<table>`` as Parquet, one folder per layer
(staging, intermediate, marts, reporting).  Staging and intermediate are
exposed as temporary views; dimensions, calendar, fact and reports are
overwritten on every run, so a rerun replaces and never appends.

The intermediate model feeds three dimensions and the fact.  Rather than
recomputing the dedupe shuffle for each of them, it is written once as
Parquet in the target (the stored copy behind the intermediate view) and
read back: that cuts the lineage, lets each dimension read only its own
columns, and survives the loss of executors.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.measures import readable_measures
from salesmart.operators import reports, star
from salesmart.operators.dedupe import latest_per_key, versions_of, without_versions_of
from salesmart.operators.staging import enrich_sales, stage_rows, stage_sales
from salesmart.plans import incremental
from salesmart.schemas import ENRICHED_COLUMNS, LINE_KEY, RAW_COLUMNS, STAGED_COLUMNS
from salesmart.sources.calendar import Calendar
from salesmart.storage import Workspace

STAGING = "staging"
INTERMEDIATE = "intermediate"
MARTS = "marts"
REPORTING = "reporting"

# Every published table in build order: (layer, name).
PUBLISHED_TABLES = [
    (STAGING, "stg_store_files"),
    (INTERMEDIATE, "int_store_unioned"),
    (MARTS, "dim_stores"),
    (MARTS, "dim_customers"),
    (MARTS, "dim_products"),
    (MARTS, "dim_date"),
    (MARTS, "fct_store_sales"),
    (REPORTING, "rpt_sales_summary"),
    (REPORTING, "rpt_monthly_store_sales"),
    (REPORTING, "rpt_product_performance"),
    (REPORTING, "rpt_customer_sales"),
]

def table_location(target_dir: str, layer: str, name: str) -> str:
    return os.path.join(target_dir, layer, name)


def publish_view(df: DataFrame, layer: str, name: str) -> DataFrame:
    """Expose ``df`` to SQL as ``<name>`` (and ``<layer>_<name>``) without storing it."""
    df.createOrReplaceTempView(name)
    df.createOrReplaceTempView(f"{layer}_{name}")
    return df


def publish_table(
    df: DataFrame,
    target_dir: str,
    layer: str,
    name: str,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Replace table ``layer.name`` with ``df`` and return the stored table.

    Overwrite mode replaces every file (and every partition) of an earlier
    run.  The returned DataFrame reads the written files, so later steps
    start from storage, not from the lineage that produced them.
    """
    spark = df.sparkSession
    path = table_location(target_dir, layer, name)
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    writer = rows.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    if partition_by:
        stored = stored.select(*df.columns)
    stored.createOrReplaceTempView(name)
    return stored


def read_published(spark: SparkSession, target_dir: str, layer: str, name: str) -> DataFrame:
    """Read a table published by :func:`build_warehouse`."""
    table = spark.read.parquet(table_location(target_dir, layer, name))
    return table.select(*ENRICHED_COLUMNS) if layer == INTERMEDIATE else table


# Tables of one layer do not depend on each other, so they are written as
# concurrent Spark jobs; the scheduler interleaves their tasks.
PUBLISH_THREADS = 4


def _publish_all(
    target_dir: str, layer: str, tables: dict[str, tuple[DataFrame, list[str] | None]]
) -> dict[str, DataFrame]:
    """Publish independent tables of one layer concurrently, in name order of
    the given mapping; returns the stored tables."""
    with ThreadPoolExecutor(max_workers=PUBLISH_THREADS) as pool:
        futures = {
            name: pool.submit(publish_table, df, target_dir, layer, name, part) for name, (df, part) in tables.items()
        }
        return {name: f.result() for name, f in futures.items()}


def _dimensions(lines: DataFrame, calendar: Calendar) -> dict[str, tuple[DataFrame, None]]:
    return {
        "dim_stores": (star.dim_stores(lines), None),
        "dim_customers": (star.dim_customers(lines), None),
        "dim_products": (star.dim_products(lines), None),
        "dim_date": (calendar.frame(lines.sparkSession), None),
    }


def _reports(fct: DataFrame, products: DataFrame, calendar: Calendar) -> dict[str, tuple[DataFrame, None]]:
    return {
        "rpt_sales_summary": (reports.sales_summary(fct, calendar), None),
        "rpt_monthly_store_sales": (reports.monthly_store_sales(fct, calendar), None),
        "rpt_product_performance": (reports.product_performance(fct, products, calendar), None),
        "rpt_customer_sales": (reports.customer_sales(fct), None),
    }


@dataclass
class Warehouse:
    """The published tables of one build, keyed by (layer, name)."""

    target_dir: str
    calendar: Calendar
    tables: dict[tuple[str, str], DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        for (_, n), df in self.tables.items():
            if n == name:
                return df
        raise KeyError(name)

    def row_counts(self) -> DataFrame:
        """(layer, table_name, row_count) of every published table.

        One Spark job: each count is answered from Parquet footers.
        """
        parts = [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
            )
            for (layer, name), df in self.tables.items()
        ]
        return reduce(DataFrame.unionByName, parts)


def build_warehouse(
    raw: DataFrame,
    target_dir: str,
    calendar: Calendar = Calendar(),
    fact_partition_by: list[str] | None = None,
    layers: Iterable[str] | None = None,
    is_current: bool = False,
    keep: Sequence[str] = (),
) -> Warehouse:
    """Build and publish staging, intermediate, dimensions, calendar, fact and
    reports from the raw log, in dependency order; ``layers`` limits which of
    marts and reporting are published (staging and intermediate always are,
    as everything else is built from them).  With ``is_current``, ``raw`` holds only the
    current version of every line, which then is not looked for again; its columns
    named in ``keep`` are stored with the intermediate lines, behind their view.

    The intermediate layer is built first (the dimensions and the fact read
    it), then the dimensions, the fact, and the reports from the stored fact.
    """
    spark = raw.sparkSession
    wanted = set(layers) if layers is not None else {STAGING, INTERMEDIATE, MARTS, REPORTING}
    wh = Warehouse(target_dir, calendar)

    enriched_lazy = enrich_sales(stage_rows(raw, keep), keep) if is_current else enrich_sales(stage_sales(raw))
    int_path = table_location(target_dir, INTERMEDIATE, "int_store_unioned")
    enriched_lazy.write.mode("overwrite").parquet(int_path)
    enriched = read_published(spark, target_dir, INTERMEDIATE, "int_store_unioned")
    wh.tables[(STAGING, "stg_store_files")] = publish_view(enriched.select(*STAGED_COLUMNS), STAGING, "stg_store_files")
    wh.tables[(INTERMEDIATE, "int_store_unioned")] = publish_view(enriched, INTERMEDIATE, "int_store_unioned")

    if MARTS in wanted:
        marts = _publish_all(
            target_dir,
            MARTS,
            {**_dimensions(enriched, calendar), "fct_store_sales": (star.fact_sales(enriched), fact_partition_by)},
        )
        wh.tables.update({(MARTS, n): df for n, df in marts.items()})
        products, fct = marts["dim_products"], marts["fct_store_sales"]
    else:
        products = star.dim_products(enriched)
        fct = star.fact_sales(enriched)

    if REPORTING in wanted:
        rpts = _publish_all(target_dir, REPORTING, _reports(fct, products, calendar))
        wh.tables.update({(REPORTING, n): df for n, df in rpts.items()})
    return wh


def open_warehouse(spark: SparkSession, target_dir: str, calendar: Calendar = Calendar()) -> Warehouse:
    """The tables of an earlier build, read from ``target_dir``."""
    wh = Warehouse(target_dir, calendar)
    enriched = read_published(spark, target_dir, INTERMEDIATE, "int_store_unioned")
    for layer, name in PUBLISHED_TABLES:
        if name == "stg_store_files":
            wh.tables[(layer, name)] = enriched.select(*STAGED_COLUMNS)
        elif name == "int_store_unioned":
            wh.tables[(layer, name)] = enriched
        else:
            wh.tables[(layer, name)] = read_published(spark, target_dir, layer, name)
    return wh


DIMENSIONS, FACTS = f"{MARTS}.dimensions", f"{MARTS}.facts"


def rebuild_layer(raw: DataFrame, target_dir: str, layer: str = REPORTING, calendar: Calendar = Calendar()) -> Warehouse:
    """Publish the tables of one layer again from the published tables and views beneath
    it, and leave all others as they are; returns the rebuilt tables.

    Layers are staging, intermediate, marts, marts.dimensions, marts.facts and
    reporting.  Staging is a view of the raw log, and intermediate stores what that
    view shows now.  All other layers read stored tables: what came in since the fact was built
    does not show in rebuilt reports.  Rebuilding all layers in turn equals a full
    build.
    """
    if layer not in (STAGING, INTERMEDIATE, MARTS, DIMENSIONS, FACTS, REPORTING):
        raise ValueError(f"no layer named {layer}")
    rebuilt = Warehouse(target_dir, calendar)
    if layer == STAGING:
        rebuilt.tables[(STAGING, "stg_store_files")] = publish_view(stage_sales(raw), STAGING, "stg_store_files")
        return rebuilt
    if layer == INTERMEDIATE:
        lines = publish_table(enrich_sales(stage_sales(raw)), target_dir, INTERMEDIATE, "int_store_unioned")
        rebuilt.tables[(INTERMEDIATE, "int_store_unioned")] = publish_view(lines, INTERMEDIATE, "int_store_unioned")
        return rebuilt
    stored = open_warehouse(raw.sparkSession, target_dir, calendar)
    tables: dict[str, tuple[DataFrame, list[str] | None]] = {}
    if layer in (MARTS, DIMENSIONS):
        tables |= _dimensions(stored["int_store_unioned"], calendar)
    if layer in (MARTS, FACTS):
        tables["fct_store_sales"] = (star.fact_sales(stored["int_store_unioned"]), None)
    if layer == REPORTING:
        tables |= _reports(stored["fct_store_sales"], stored["dim_products"], calendar)
    schema = layer.split(".")[0]
    rebuilt.tables = {(schema, name): df for name, df in _publish_all(target_dir, schema, tables).items()}
    return rebuilt


def refresh_warehouse(
    stored_dir: str, target_dir: str, old_raw: DataFrame, new_raw: DataFrame, calendar: Calendar = Calendar()
) -> Warehouse:
    """Merge the lines of ``new_raw`` into the warehouse in ``stored_dir`` and write
    the result to ``target_dir``, another folder, so that readers of the old
    tables are not disturbed and a run cut short is simply run again.

    For touched lines the newest version over old and new rows counts; a measure
    that cannot be read is NULL.  Days, months and customers without a touched
    line keep their report rows.  Product performance is built anew, as a new
    name of a product changes every month in which it sold.  Merging the same
    rows again changes nothing.
    """
    spark = new_raw.sparkSession
    stored = open_warehouse(spark, stored_dir, calendar)
    before = stored["int_store_unioned"]
    work = Workspace(spark, "refresh")
    incoming = work.store(latest_per_key(new_raw.select(*RAW_COLUMNS)), "incoming")
    fresh_path = os.path.join(target_dir, "merged_lines")
    enrich_sales(stage_rows(readable_measures(incremental.merged_versions(old_raw, incoming)))).write.mode("overwrite").parquet(fresh_path)
    fresh = spark.read.parquet(fresh_path)
    # Found once: the merge leaves these lines out, and three reports look up their days or customers.
    replaced = work.store(versions_of(before, fresh).select(*LINE_KEY, "transaction_date", "customer_id"), "replaced")
    lines = without_versions_of(before, replaced).unionByName(fresh)
    touched = replaced.select("transaction_date", "customer_id").unionByName(fresh.select("transaction_date", "customer_id"))
    dates = touched.select("transaction_date").where("transaction_date is not null").distinct()

    wh = Warehouse(target_dir, calendar)
    lines = publish_table(lines, target_dir, INTERMEDIATE, "int_store_unioned")
    wh.tables[(STAGING, "stg_store_files")] = publish_view(lines.select(*STAGED_COLUMNS), STAGING, "stg_store_files")
    wh.tables[(INTERMEDIATE, "int_store_unioned")] = lines
    marts = _publish_all(target_dir, MARTS, {**_dimensions(lines, calendar), "fct_store_sales": (star.fact_sales(lines), None)})
    fct = marts["fct_store_sales"]
    refreshed = _reports(fct, marts["dim_products"], calendar) | {
        "rpt_sales_summary": (incremental.refresh_sales_summary(stored["rpt_sales_summary"], fct, dates, calendar), None),
        "rpt_monthly_store_sales": (
            incremental.refresh_monthly_store_sales(stored["rpt_monthly_store_sales"], fct, dates, calendar),
            None,
        ),
        "rpt_customer_sales": (incremental.refresh_customer_sales(stored["rpt_customer_sales"], fct, touched), None),
    }
    wh.tables |= {(MARTS, n): df for n, df in marts.items()}
    wh.tables |= {(REPORTING, n): df for n, df in _publish_all(target_dir, REPORTING, refreshed).items()}
    return wh


def table_row_counts(wh: Warehouse) -> DataFrame:
    """Row count of every published table, ordered by layer then name."""
    return (
        wh.row_counts()
        .select(F.col("layer").alias("table_schema"), "table_name", "row_count")
        .orderBy("table_schema", "table_name")
    )


def _warehouse_counts_sql(calendar: Calendar = Calendar()) -> str:
    counts = {
        (STAGING, "stg_store_files"): "SELECT count(*) FROM stg",
        (INTERMEDIATE, "int_store_unioned"): "SELECT count(*) FROM enriched",
        (MARTS, "dim_stores"): "SELECT count(*) FROM dim_stores",
        (MARTS, "dim_customers"): "SELECT count(*) FROM dim_customers",
        (MARTS, "dim_products"): "SELECT count(*) FROM dim_products",
        (MARTS, "dim_date"): f"SELECT {max(calendar.days, 0)}",
        (MARTS, "fct_store_sales"): "SELECT count(*) FROM fct",
        (REPORTING, "rpt_sales_summary"): f"SELECT count(*) FROM ({reports.sales_summary_sql(calendar)})",
        (REPORTING, "rpt_monthly_store_sales"): f"SELECT count(*) FROM ({reports.monthly_store_sales_sql(calendar)})",
        (REPORTING, "rpt_product_performance"): f"SELECT count(*) FROM ({reports.product_performance_sql(calendar)})",
        (REPORTING, "rpt_customer_sales"): f"SELECT count(*) FROM ({reports.CUSTOMER_SALES_SQL})",
    }
    rows = "\nUNION ALL\n".join(
        f"SELECT '{layer}' AS layer, '{name}' AS table_name, CAST(({sql}) AS BIGINT) AS row_count"
        for (layer, name), sql in counts.items()
    )
    return f"WITH {star.STAR_CTES} {rows}"


# Reference SQL (DuckDB) for the published row counts, over a view named
# store_files_raw.
BUILD_WAREHOUSE_SQL = _warehouse_counts_sql()
TABLE_ROW_COUNTS_SQL = (
    f"SELECT layer AS table_schema, table_name, row_count FROM ({BUILD_WAREHOUSE_SQL}) ORDER BY 1, 2"
)
