"""Catalogue-driven data-quality runs: a report of failure counts and the
stored violating rows of each check.

The catalogue is configuration (a few dozen rows) and is read on the driver
to build the plan.  Checks that test single rows are folded into one
aggregation per table, and checks that count or look up values into another, so
the fact is read twice for any number of checks.  Everything is one Spark job
that returns one small DataFrame.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import as_of_date
from salesmart.functions.measures import line_amount
from salesmart.operators import quality as Q
from salesmart.plans.warehouse import Warehouse
from salesmart.storage import Workspace

STORE_THREADS = 4

ROW_CHECKS = {"not_null", "negative_sales", "invalid_quantity", "missing_category", "future_transactions", "amount_check"}


@dataclass(frozen=True)
class CheckSpec:
    check_name: str
    model: str
    check_type: str
    column_names: tuple[str, ...]
    parent_model: str | None = None
    parent_column: str | None = None
    accepted_values: tuple[str, ...] | None = None
    severity: str = "error"
    enabled: bool = True


def load_catalog(catalog: DataFrame) -> list[CheckSpec]:
    """Read the check catalogue (configuration, a few rows) into specs."""
    specs = []
    for r in catalog.orderBy("check_name").collect():
        specs.append(
            CheckSpec(
                check_name=r["check_name"],
                model=r["model"],
                check_type=r["check_type"],
                column_names=tuple(r["column_names"] or ()),
                parent_model=r["parent_model"],
                parent_column=r["parent_column"],
                accepted_values=None if r["accepted_values"] is None else tuple(r["accepted_values"]),
                severity=r["severity"],
                enabled=bool(r["enabled"]),
            )
        )
    return specs


def select_checks(
    specs: list[CheckSpec], names: list[str] | None = None, models: list[str] | None = None
) -> list[CheckSpec]:
    """Checks chosen by name or by model; by default every enabled check."""
    if names is None and models is None:
        return [s for s in specs if s.enabled]
    return [
        s
        for s in specs
        if (names is not None and s.check_name in names) or (models is not None and s.model in models)
    ]


def _row_condition(spec: CheckSpec, wh: Warehouse) -> Column:
    c = spec.column_names
    t = spec.check_type
    if t in ("not_null", "missing_category"):
        return F.col(c[0]).isNull()
    if t == "negative_sales":
        return F.col(c[0]) < 0
    if t == "invalid_quantity":
        return F.col(c[0]) <= 0
    if t == "future_transactions":
        return wh.calendar.key_range(c[0]) & (F.col("transaction_date") > as_of_date(wh.calendar.as_of))
    if t == "amount_check":
        q, p, tot = c[:3] if len(c) >= 3 else ("quantity", "unit_price", "total_amount")
        expected = line_amount(q, p)
        return F.col(q).isNotNull() & F.col(p).isNotNull() & F.col(tot).isNotNull() & (expected != F.col(tot))
    raise ValueError(f"not a row check: {t}")


def violations(spec: CheckSpec, wh: Warehouse) -> DataFrame:
    """The rows (or offending values) one catalogued check reports."""
    df = wh[spec.model]
    c = list(spec.column_names)
    t = spec.check_type
    name = F.lit(spec.check_name).alias("check_name")
    if t == "not_null":
        cols = [x for x in ("transaction_id", "product_id", "store_id") if x in df.columns]
        return Q.check_not_null(df, c[0]).select(name, *cols) if len(cols) == 3 else Q.check_not_null(df, c[0])
    if t == "unique":
        return Q.check_unique(df, c[0])
    if t == "unique_combination":
        return Q.check_unique_combination(df, c)
    if t == "relationships":
        parent = wh[spec.parent_model]
        return Q.check_relationships(df, c[0], parent, spec.parent_column).select(
            name, "transaction_id", "product_id", F.col(c[0]).cast("string").alias("value")
        )
    if t == "accepted_values":
        return Q.check_accepted_values(df, c[0], spec.accepted_values or ()).select(name, "value", "n_records")
    if t == "duplicate_transactions":
        return df.groupBy(c[0]).agg(F.count(F.lit(1)).alias("cnt")).where("cnt > 1")
    if t == "negative_sales":
        return df.where(F.col(c[0]) < 0)
    if t == "invalid_quantity":
        return df.where(F.col(c[0]) <= 0)
    if t == "missing_category":
        return Q.check_missing_category(df)
    if t == "future_transactions":
        return Q.check_future_transactions(df, wh.calendar)
    if t == "amount_check":
        return Q.total_amount_mismatches(df, 0.0)
    raise ValueError(f"unknown check type: {t}")


def _named_counts(counts: DataFrame, specs: list[CheckSpec]) -> DataFrame:
    """(check_name, failures) from one row with a column ``c<i>`` for each check."""
    named = [F.struct(F.lit(s.check_name).alias("check_name"), F.col(f"c{i}").alias("failures")) for i, s in enumerate(specs)]
    return counts.select(F.explode(F.array(*named)).alias("r")).select("r.check_name", "r.failures")


def _grouped_failures(specs: list[CheckSpec], wh: Warehouse) -> DataFrame:
    """(check_name, failures) of checks of one table that count equal values or look
    them up in another table.

    The table is read once.  Every row gives one key for each check, and equal
    keys are counted together, first within each task.
    """

    def key(columns: Iterable[str]) -> Column:
        return F.array(*[F.col(c).cast("string") for c in columns]).alias("key")

    def checked(s: CheckSpec) -> Iterable[str]:
        return s.column_names if s.check_type == "unique_combination" else s.column_names[:1]

    keys = F.array(*[F.struct(F.lit(i).alias("i"), key(checked(s))) for i, s in enumerate(specs)])
    groups = wh[specs[0].model].select(F.explode(keys).alias("g")).groupBy("g.i", "g.key").agg(F.count(F.lit(1)).alias("n"))
    parents = [
        wh[s.parent_model].select(F.lit(i).alias("i"), key([s.parent_column])).distinct()
        for i, s in enumerate(specs)
        if s.check_type == "relationships"
    ]
    if parents:
        groups = groups.join(reduce(DataFrame.unionByName, parents).withColumn("known", F.lit(True)), ["i", "key"], "left")

    def failures(i: int, s: CheckSpec) -> Column:
        own, value = F.col("i") == i, F.col("key")[0]
        if s.check_type == "relationships":
            return F.sum(F.when(own & value.isNotNull() & F.col("known").isNull(), F.col("n")))
        if s.check_type == "accepted_values":
            return F.count_if(own & value.isNotNull() & ~value.isin(*(s.accepted_values or ())))
        return F.count_if(own & (F.col("n") > 1) & (value.isNotNull() | F.lit(s.check_type != "unique")))

    return _named_counts(groups.agg(*[F.coalesce(failures(i, s), F.lit(0)).alias(f"c{i}") for i, s in enumerate(specs)]), specs)


def failure_counts(specs: list[CheckSpec], wh: Warehouse) -> DataFrame:
    """(check_name, failures) for every spec, as one DataFrame.

    Each table is read twice at most: once for all checks of single rows and once
    for all others.
    """
    by_table: dict[tuple[str, bool], list[CheckSpec]] = {}
    for s in specs:
        by_table.setdefault((s.model, s.check_type in ROW_CHECKS), []).append(s)
    parts = []
    for (model, single_rows), group in by_table.items():
        if single_rows:
            counts = wh[model].agg(*[F.count_if(_row_condition(s, wh)).alias(f"c{i}") for i, s in enumerate(group)])
            parts.append(_named_counts(counts, group))
        else:
            parts.append(_grouped_failures(group, wh))
    if not parts:
        spark = next(iter(wh.tables.values())).sparkSession
        return spark.createDataFrame([], "check_name string, failures bigint")
    return reduce(DataFrame.unionByName, parts)


def quality_report(specs: list[CheckSpec], wh: Warehouse) -> DataFrame:
    """(check_name, model, severity, failures, status) per selected check.

    status is pass without failures, else fail for severity error and warn
    for severity warn.
    """
    if not specs:
        spark = next(iter(wh.tables.values())).sparkSession
        return spark.createDataFrame([], "check_name string, model string, severity string, failures bigint, status string")
    model = F.create_map(*[x for s in specs for x in (F.lit(s.check_name), F.lit(s.model))])
    severity = F.create_map(*[x for s in specs for x in (F.lit(s.check_name), F.lit(s.severity))])
    counts = failure_counts(specs, wh)
    sev = severity[F.col("check_name")]
    status = (
        F.when(F.col("failures") == 0, F.lit("pass")).when(sev == "warn", F.lit("warn")).otherwise(F.lit("fail"))
    )
    return counts.select(
        "check_name",
        model[F.col("check_name")].alias("model"),
        sev.alias("severity"),
        F.col("failures").cast("long").alias("failures"),
        status.alias("status"),
    )


# Checks whose violations are the very rows that meet the condition of _row_condition.
ROWS_AS_THEY_ARE = {"not_null", "negative_sales", "invalid_quantity"}


def _failing_rows(specs: list[CheckSpec], wh: Warehouse, work: Workspace) -> dict[str, Warehouse]:
    """By check name, for checks that share a table: a warehouse in which this table has only
    the rows that fail one of them, with the columns they report.

    These rows are few, so each table is searched once and not again for each check.
    """
    by_table: dict[str, list[CheckSpec]] = {}
    for s in specs:
        if s.check_type in ROWS_AS_THEY_ARE:
            by_table.setdefault(s.model, []).append(s)
    found = {}
    for model, group in by_table.items():
        if len(group) > 1:
            reported = {c for s in group for c in [*violations(s, wh).columns, *s.column_names]}
            failing = wh[model].where(reduce(Column.__or__, [_row_condition(s, wh) for s in group]))
            rows = work.store(failing.select(*[c for c in failing.columns if c in reported]), model)
            few = Warehouse(wh.target_dir, wh.calendar, {("", model): rows})
            found |= {s.check_name: few for s in group}
    return found


def store_failures(specs: list[CheckSpec], wh: Warehouse, target_dir: str) -> DataFrame:
    """Write each check's violating rows to ``<target>/failures/<check_name>``
    (overwriting an earlier run) and return (check_name, stored_rows).

    The rows are written from the executors; the counts are read back from
    the stored tables' Parquet footers.
    """
    spark = next(iter(wh.tables.values())).sparkSession
    if not specs:
        return spark.createDataFrame([], "check_name string, stored_rows bigint")
    failing = _failing_rows(specs, wh, Workspace(spark, "failures"))

    def store(s: CheckSpec) -> DataFrame:
        path = os.path.join(target_dir, "failures", s.check_name)
        violations(s, failing.get(s.check_name, wh)).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path).agg(F.count(F.lit(1)).alias("stored_rows")).select(
            F.lit(s.check_name).alias("check_name"), "stored_rows"
        )

    # each check writes its own table; they are independent Spark jobs
    with ThreadPoolExecutor(max_workers=STORE_THREADS) as pool:
        parts = list(pool.map(store, specs))
    return reduce(DataFrame.unionByName, parts)


def _count(sql: str, where: str = "") -> str:
    return f"(SELECT count(*) FROM ({sql}) q {where})"


# Reference SQL (DuckDB) for the report of the default suite, over views
# named store_files_raw and check_catalog: each check's failure count from
# the query that lists its violations.
_DEFAULT_COUNTS = {
    **{name: _count(Q.CHECK_NOT_NULL_SQL, f"WHERE check_name = '{name}'") for name, _, _ in Q.NOT_NULL_CHECKS},
    "unique_stg_transaction_id": _count(Q.CHECK_UNIQUE_TRANSACTION_ID_SQL),
    "unique_combination_fct_line": _count(Q.CHECK_UNIQUE_LINE_KEY_SQL),
    "relationships_fct_store": _count(Q.CHECK_RELATIONSHIPS_SQL, "WHERE check_name = 'relationships_fct_store'"),
    "relationships_fct_product": _count(Q.CHECK_RELATIONSHIPS_SQL, "WHERE check_name = 'relationships_fct_product'"),
    "duplicate_transaction_ids": _count(Q.CHECK_DUPLICATE_TRANSACTIONS_SQL),
    "negative_sales": _count(Q.CHECK_NEGATIVE_SALES_SQL),
    "invalid_quantity": _count(Q.CHECK_INVALID_QUANTITY_SQL),
    "missing_product_category": _count(Q.CHECK_MISSING_CATEGORY_SQL),
    "future_transactions": _count(Q.CHECK_FUTURE_TRANSACTIONS_SQL),
}

_COUNTS_SQL = "\nUNION ALL\n".join(f"SELECT '{k}' AS check_name, {v} AS failures" for k, v in _DEFAULT_COUNTS.items())

QUALITY_REPORT_SQL = f"""
WITH f AS ({_COUNTS_SQL})
SELECT c.check_name, c.model, c.severity, CAST(f.failures AS BIGINT) AS failures,
  CASE WHEN f.failures = 0 THEN 'pass' WHEN c.severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM check_catalog c JOIN f ON f.check_name = c.check_name WHERE c.enabled"""

STORE_FAILURES_SQL = f"""
WITH f AS ({_COUNTS_SQL})
SELECT c.check_name, CAST(f.failures AS BIGINT) AS stored_rows
FROM check_catalog c JOIN f ON f.check_name = c.check_name WHERE c.enabled"""
