"""Layer loads: create the layers, load bronze strictly, refresh silver and gold, run the checks.

Every load writes a whole run first and publishes it in one step (see
``ingot.sources.publish``), so a failure leaves the previous layer readable and
a rerun replaces rather than appends.  Each step records an audit row with its
row counts, elapsed seconds, status and error.  Rows written are counted with
``DataFrame.observe`` during the writes themselves, never by a second pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cache, reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingot.plans import gold as G
from ingot.plans import silver as S
from ingot.plans.checks import QUALITY_QUERIES, store_row_checks
from ingot.plans.snapshot import Snapshot
from ingot.operators.joins import lookup
from ingot.sources.feed_lines import LINEAGE, bad_lines, judge_fields, latest_deliveries, parse, split_lines, typed_rows, width_ok
from ingot.session import scratch_path
from ingot.sources.publish import Warehouse, timed
from ingot.sources.readers import use_published
from ingot.sources.schemas import BRONZE, FEEDS, SILVER, text_columns, text_width
from ingot.sources.tables import read_bronze, read_feed_lines, read_table

LAYERS = ("bronze", "silver", "gold")

# Landed lines after splitting, as stored by feed for a strict load.
_SPLIT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("_well_formed", T.BooleanType()),
        T.StructField("_fields", T.ArrayType(T.StringType())),
        T.StructField("feed", T.StringType()),
    ]
)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("run", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("sqlstate", T.StringType()),
    ]
)


def row_count(name: str = "rows"):
    return F.count(F.lit(1)).alias(name)


def _error_fields(exc: Exception) -> tuple[str, str | None]:
    state = exc.getSqlState() if isinstance(exc, PySparkException) else None
    return str(exc), state


def audit_failure(run: str, layer: str, table: str, seconds: float, exc: Exception) -> tuple:
    """The audit row of a table whose step failed."""
    return (run, layer, table, None, None, seconds, "failed", *_error_fields(exc))


def write_audit(wh: Warehouse, run: str, rows: list[tuple]) -> None:
    """Record audit rows of a run (a handful of rows, one per table)."""
    audit = wh.spark.createDataFrame(rows, AUDIT_SCHEMA)
    audit.coalesce(1).write.mode("overwrite").parquet(f"{wh.root}/audit/run={run}")


def publish_audited(wh: Warehouse, run: str, layers: list[str], audit: list[tuple]) -> None:
    """Publish a run's layers, then record its audit: the tables count as loaded only once they are published."""
    try:
        with timed() as t:
            wh.publish({layer: run for layer in layers})
    except Exception as exc:
        write_audit(wh, run, [*rolled_back(audit), audit_failure(run, "publication", ", ".join(layers), t.seconds, exc)])
        raise
    write_audit(wh, run, audit)


def rolled_back(audit: list[tuple]) -> list[tuple]:
    """Audit rows of tables that were written but, after a later failure, not published."""
    return [(*row[:6], "rolled_back", *row[7:]) if row[6] in ("ok", "loaded") else row for row in audit]


def read_audit(wh: Warehouse) -> DataFrame:
    return wh.spark.read.parquet(f"{wh.root}/audit")


# --- layer creation and width checks ------------------------------------------


def _sql_type(dtype: T.DataType, width: int | None) -> str:
    return f"VARCHAR({width})" if width is not None else dtype.simpleString().upper()


def create_layers(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None, *, replace: bool = False
) -> DataFrame:
    """Create the three namespaces and the twelve empty typed tables; one row per created column.

    Bronze tables take the names, types and column order of the given tables;
    silver adds the load stamp, the category id of products and real sales
    dates.  Text columns are declared ``VARCHAR(n)`` so that Spark rejects an
    over-long value on insert.  Existing tables are kept unless ``replace``.
    """
    wh = Warehouse(spark, warehouse_dir)
    rows = []
    for layer in LAYERS:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer} LOCATION '{wh.root}/catalog/{layer}'")
    for layer in ("bronze", "silver"):
        for table in FEEDS:
            if layer == "bronze":
                schema = read_table(spark, bronze_dir, table).schema
            else:
                schema = SILVER[table]
            columns = []
            for position, f in enumerate(schema.fields, start=1):
                width = text_width(table, f.name) if isinstance(f.dataType, T.StringType) else None
                columns.append(f"`{f.name}` {_sql_type(f.dataType, width)}")
                rows.append((layer, table, position, f.name, f.dataType.simpleString(), width))
            if replace:
                spark.sql(f"DROP TABLE IF EXISTS {layer}.{table}")
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {layer}.{table} ({', '.join(columns)}) USING parquet "
                f"LOCATION '{wh.root}/catalog/{layer}/{table}-{wh.new_run()}'"
            )
    schema = "layer string, table_name string, position int, column_name string, data_type string, max_chars int"
    return spark.createDataFrame(rows, schema)


def width_violations(df: DataFrame, table: str) -> DataFrame:
    """Distinct text values of a feed longer than their declared width (beyond it not only spaces)."""
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
            for c in text_columns(table)
        ]
    )
    exploded = df.select(F.explode(cells).alias("cell")).select("cell.*")
    bad = exploded.where(F.col("value").isNotNull() & _over_width(table))
    return bad.groupBy("column_name", "value").agg(row_count()).select(
        F.lit(table).alias("table_name"),
        "column_name",
        "value",
        F.length("value").alias("chars"),
        "rows",
    )


def _over_width(table: str):
    expr = None
    for c in text_columns(table):
        cond = (F.col("column_name") == c) & ~width_ok(F.col("value"), text_width(table, c))
        expr = cond if expr is None else expr | cond
    return expr


def enforce_widths(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Text values of the bronze tables that exceed their declared widths, per table and column."""
    parts = [width_violations(read_bronze(spark, bronze_dir, t), t) for t in FEEDS]
    return reduce(DataFrame.unionByName, parts)


# --- bronze ---------------------------------------------------------------------


SPLIT_LINES = "split_lines"


def staged_lines(wh: Warehouse, run: str, lines: DataFrame) -> DataFrame:
    """The data lines split into fields, stored by feed.

    Every line is split once; each feed is then typed from its own partition
    instead of rescanning all landed lines.
    """
    path = wh.table_path(run, "staging", SPLIT_LINES)
    split_lines(lines).write.mode("overwrite").partitionBy("feed").parquet(path)
    return wh.spark.read.schema(_SPLIT_SCHEMA).parquet(path)


def load_bronze(spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Strict refresh of the six bronze tables from the latest delivery of every landed file.

    Every line is parsed once into a staged table of the run.  If no feed has
    a bad line, all six typed tables are written and published together
    (status 'loaded'); otherwise nothing is published, feeds with bad lines are
    'failed' and the others 'rolled_back'.  One row per feed present.
    """
    return load_bronze_lines(spark, read_feed_lines(spark, landing_dir), warehouse_dir)


def load_bronze_lines(spark: SparkSession, landed: DataFrame, warehouse_dir: str | None = None) -> DataFrame:
    """``load_bronze`` over a DataFrame of landed lines (see ``ingot.sources.csv_files``).

    Lines are split once and stored by feed; each feed is judged and typed from
    its own part.  The audit has a row per feed, also when a step fails.
    """
    wh = Warehouse(spark, warehouse_dir)
    run = wh.new_run()
    lines = latest_deliveries(landed)
    audit, table = [], FEEDS[0]
    with timed() as whole:
        try:
            split = staged_lines(wh, run, lines)
            judged = {feed: judge_fields(split, feed, ["feed", *LINEAGE]) for feed in FEEDS}
            bad = [
                rows.where(F.col("_reason").isNotNull()).select("feed", *LINEAGE, F.col("_reason").alias("reason"))
                for rows in judged.values()
            ]
            quarantined = spark.read.parquet(wh.write(run, "quarantine", "bad_lines", reduce(DataFrame.unionByName, bad)))
            # One row per feed each.
            count = lambda rows, what: {r[0]: r[1] for r in rows.groupBy("feed").agg(what).collect()}
            files = count(lines, F.count_distinct("file_name"))
            data_lines, bad_lines_of = count(split, row_count()), count(quarantined, row_count())
            for table in [] if bad_lines_of else FEEDS:
                written = Observation()
                with timed() as t:
                    wh.write(run, "bronze", table, typed_rows(judged[table], table).drop(*LINEAGE).observe(written, row_count()))
                n = written.get["rows"]
                audit.append((run, "bronze", table, n, n, t.seconds, "loaded", None, None))
        except Exception as exc:
            failure = exc
        else:
            failure = None
    if failure is not None:
        reached = [row[2] for row in audit] + [table]
        missed = [(run, "bronze", t, None, None, 0.0, "rolled_back", None, None) for t in FEEDS if t not in reached]
        write_audit(wh, run, [*rolled_back(audit), audit_failure(run, "bronze", table, whole.seconds, failure), *missed])
        raise failure
    # The split lines were made by this run; the quarantine keeps what matters of them.
    wh.remove_own(wh.table_path(run, "staging", SPLIT_LINES))
    result = []
    for feed in files:
        n, bad_n = data_lines.get(feed, 0), bad_lines_of.get(feed, 0)
        status = "loaded" if not bad_lines_of else ("failed" if bad_n else "rolled_back")
        result.append((feed, files[feed], n, bad_n, status))
        if bad_lines_of:
            audit.append((run, "bronze", feed, n, 0, 0.0, status, f"{bad_n} bad lines" if bad_n else None, None))
    if bad_lines_of:
        write_audit(wh, run, audit)
    else:
        publish_audited(wh, run, ["bronze"], audit)
    schema = "feed string, files bigint, data_lines bigint, bad_lines bigint, status string"
    return spark.createDataFrame(sorted(result), schema)


# --- silver ---------------------------------------------------------------------


def write_silver(
    wh: Warehouse, run: str, bronze: dict[str, DataFrame], load_ts: dt.datetime, as_of: dt.date
) -> tuple[list[tuple], Exception | None]:
    audit, failure = [], None
    for table in FEEDS:
        if failure is not None:
            audit.append((run, "silver", table, None, None, 0.0, "rolled_back", None, None))
            continue
        source, written = bronze[table], Observation()
        if table == "erp_cust_az12":
            cleansed = S.cleanse_demographics(source, load_ts, as_of)
        else:
            cleansed = S.cleanse(table, source, load_ts)
        with timed() as t:
            try:
                wh.write(run, "silver", table, cleansed.observe(written, row_count()))
                # Parquet files know their row counts.
                read = source.count()
            except Exception as exc:
                failure = exc
        if failure is None:
            audit.append(
                (run, "silver", table, read, written.get["rows"], t.seconds, "ok", None, None)
            )
        else:
            message, state = _error_fields(failure)
            audit = rolled_back(audit)
            audit.append((run, "silver", table, None, None, t.seconds, "failed", message, state))
    return audit, failure


def load_silver(
    spark: SparkSession,
    bronze_dir: str,
    warehouse_dir: str | None = None,
    *,
    load_ts: dt.datetime = S.LOAD_TS,
    as_of: dt.date = S.AS_OF,
) -> DataFrame:
    """Refresh the six silver tables with one load stamp; publish them only if all succeed.

    Returns one row per table with rows read and written, status and seconds.
    A failing step is recorded in the audit and re-raised, and no silver table
    changes.
    """
    wh = Warehouse(spark, warehouse_dir)
    run = wh.new_run()
    bronze = {t: read_bronze(spark, bronze_dir, t) for t in FEEDS}
    audit, failure = write_silver(wh, run, bronze, load_ts, as_of)
    if failure is not None:
        write_audit(wh, run, audit)
        raise failure
    publish_audited(wh, run, ["silver"], audit)
    rows = [(a[2], a[3], a[4], a[6], a[5]) for a in audit]
    schema = "table_name string, rows_read bigint, rows_written bigint, status string, seconds double"
    return spark.createDataFrame(rows, schema)


# --- gold -------------------------------------------------------------------------

GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")


def write_gold(wh: Warehouse, run: str, star: Callable[[], G.Star]) -> tuple[dict[str, int], list[tuple], Exception | None]:
    """Write the star schema; the rows per table, the audit, and what stopped it, if anything did."""
    counts, audit, failure = {}, [], None
    for name in GOLD_TABLES:
        if failure is not None:
            audit.append((run, "gold", name, None, None, 0.0, "rolled_back", None, None))
            continue
        obs = Observation()
        with timed() as t:
            try:
                wh.write(run, "gold", name, getattr(star(), name).observe(obs, row_count()))
            except Exception as exc:
                failure = exc
        if failure is None:
            counts[name] = obs.get["rows"]
            audit.append((run, "gold", name, None, counts[name], t.seconds, "ok", None, None))
        else:
            audit = rolled_back(audit)
            audit.append((run, "gold", name, None, None, t.seconds, "failed", *_error_fields(failure)))
    return counts, audit, failure


def name_layers(wh: Warehouse) -> None:
    """Point ``bronze.<feed>``, ``silver.<feed>`` and ``gold.<table>`` at the published tables.

    The names are external tables of the session catalog: they outlive the
    session where the catalog does, and dropping one deletes no data.  Names
    move one by one; a reader that must not straddle two runs uses
    ``ingot.sources.readers``.
    """
    spark = wh.spark
    for layer, run in wh.published().items():
        if layer not in LAYERS:
            continue
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer} LOCATION '{wh.root}/catalog/{layer}'")
        for table in GOLD_TABLES if layer == "gold" else FEEDS:
            name, path = f"{layer}.{table}", wh.table_path(run, layer, table)
            if spark.catalog.tableExists(name):
                if spark.catalog.getTable(name).tableType != "EXTERNAL":
                    raise ValueError(f"{name} is a managed table; it is not replaced")
                if spark.table(name).schema == spark.read.parquet(path).schema:
                    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                    spark.catalog.refreshTable(name)
                    continue
                # Other columns need a new definition; the files of an external table stay.
                spark.sql(f"DROP TABLE {name}")
            spark.catalog.createTable(name, path, "parquet")


def publish_gold(spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build the star schema from the bronze tables, publish the three tables together and name them.

    The session's plain names ``dim_customers``, ``dim_products`` and ``fact_sales`` move in one step.
    """
    wh = Warehouse(spark, warehouse_dir)
    run = wh.new_run()
    snap = Snapshot(spark, bronze_dir)
    counts, audit, failure = write_gold(wh, run, lambda: snap.star)
    if failure is not None:
        write_audit(wh, run, audit)
        raise failure
    publish_audited(wh, run, ["gold"], audit)
    use_published(wh)
    return spark.createDataFrame(
        [(name, counts[name]) for name in GOLD_TABLES], "view_name string, rows bigint"
    )


# --- quality --------------------------------------------------------------------


def run_quality_checks(
    spark: SparkSession,
    bronze_dir: str,
    out_dir: str | None = None,
    snap: Snapshot | None = None,
) -> DataFrame:
    """Every check and profile over one snapshot: rows returned, and whether each check passed.

    The snapshot's silver tables and fact are stored first, so the checks
    read stored rows.  One scan per table counts and keeps the rows that fail its
    row checks.  ``checks.stored_failures`` reads the offending rows of each
    check from ``out_dir`` (by default a new scratch folder); the summary is in
    ``out_dir/summary``.
    """
    if snap is None:
        snap = Snapshot(spark, bronze_dir).materialize()
    out_dir = out_dir or scratch_path(spark, "quality")
    counted = store_row_checks(snap, out_dir)
    rows = []
    for name, (kind, query) in QUALITY_QUERIES.items():
        n = counted.get(name)
        if n is None:
            obs = Observation()
            query(spark, bronze_dir, snap).observe(obs, row_count()).write.mode("overwrite").parquet(
                f"{out_dir}/{name}"
            )
            n = obs.get["rows"]
        rows.append((name, kind, n, (n == 0) if kind == "check" else None))
    summary = spark.createDataFrame(
        rows, "query_name string, kind string, rows bigint, passed boolean"
    )
    summary.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/summary")
    return summary


# --- the whole warehouse ----------------------------------------------------------


def refresh_warehouse(
    spark: SparkSession,
    bronze_dir: str,
    warehouse_dir: str | None = None,
    *,
    load_ts: dt.datetime = S.LOAD_TS,
    as_of: dt.date = S.AS_OF,
    bronze: dict[str, DataFrame] | None = None,
    keep_replaced: dt.timedelta | None = None,
    run: str | None = None,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """Silver load, gold star schema and quality checks in one run, published together.

    Silver tables are written first and read back, so the star schema and the
    checks see exactly the stored snapshot.  Silver and gold are published in
    one log entry only after every step has succeeded; until then readers see
    the previous snapshot, and a stopped run is simply redone by the next one.

    ``bronze`` may give the bronze tables; they are then stored and published
    as part of the run.  With ``keep_replaced``, runs that were replaced longer
    ago and that nobody reads are removed after publication.  ``also`` names
    layers that the caller has written to ``run``, to be published with it.
    """
    wh = Warehouse(spark, warehouse_dir)
    run = run or wh.new_run()
    layers = ["silver", "gold", *also]
    if bronze is None:
        bronze = {t: read_bronze(spark, bronze_dir, t) for t in FEEDS}
    else:
        bronze = {t: spark.read.parquet(wh.write(run, "bronze", t, bronze[t])) for t in FEEDS}
        layers.insert(0, "bronze")
    audit, failure = write_silver(wh, run, bronze, load_ts, as_of)
    if failure is not None:
        write_audit(wh, run, audit)
        raise failure
    silver = {t: spark.read.parquet(wh.table_path(run, "silver", t)) for t in FEEDS}
    star = cache(lambda: G.build_star(silver))
    counts, gold_audit, failure = write_gold(wh, run, star)
    if failure is not None:
        write_audit(wh, run, rolled_back(audit) + gold_audit)
        raise failure
    stored = G.Star(*[spark.read.parquet(wh.table_path(run, "gold", n)) for n in GOLD_TABLES])
    snap = Snapshot(spark, bronze_dir, load_ts=load_ts, as_of=as_of, bronze=bronze, silver=silver, star=stored)
    try:
        run_quality_checks(spark, bronze_dir, f"{wh.root}/runs/{run}/quality", snap)
    except Exception as exc:
        checks = (run, "quality", "summary", None, None, 0.0, "failed", *_error_fields(exc))
        write_audit(wh, run, [*rolled_back(audit + gold_audit), checks])
        raise
    publish_audited(wh, run, layers, audit + gold_audit)
    use_published(wh)
    if keep_replaced is not None:
        wh.retire_runs(keep_replaced)
    return spark.createDataFrame(
        [(name, counts[name]) for name in GOLD_TABLES], "table_name string, rows bigint"
    )


# --- incremental sales ------------------------------------------------------------

INCREMENTAL = "incremental"
INCREMENTAL_COLUMNS = [f.name for f in BRONZE["crm_sales_details"].fields] + [
    "file_name", "line_no", "landed_at",
]


_DELIVERY = "file_name string, landed_at timestamp_ntz, lines bigint, run string, loaded_at timestamp_ntz"


def incremental_sales_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    deliveries_per_run: int | None = None,
    max_runs: int | None = None,
) -> DataFrame:
    """Append landed sales deliveries to bronze in landing order, each exactly once.

    Each run takes the deliveries that no published run has taken with all their
    lines, oldest first (at most ``deliveries_per_run``), and writes their good
    lines, bad lines and a log of the deliveries to a folder of its own.  A
    delivery of which more lines have arrived since is loaded again as a whole.  One publication makes them
    visible together, so a run that stops before it leaves nothing behind.  A
    reader sees the lines of each file's latest logged delivery: a correction
    replaces all earlier rows, even if it holds no good line, and an older
    delivery that turns up late replaces nothing.  Returns the table after the
    last run.
    """
    wh = Warehouse(spark, warehouse_dir)
    sales = read_feed_lines(spark, landing_dir).where(F.col("feed") == "crm_sales_details")
    deliveries = sales.groupBy("file_name", "landed_at").agg(row_count("lines"))
    runs = 0
    while max_runs is None or runs < max_runs:
        done = _published_sales(wh, "deliveries", _DELIVERY).groupBy("file_name", "landed_at").agg(F.max_by("lines", "run").alias("lines"))
        pending = deliveries.join(done, ["file_name", "landed_at", "lines"], "left_anti")
        # The oldest pending deliveries; with a batch size this is a bounded top-N.
        ordered = pending.orderBy("landed_at", "file_name")
        batch = (ordered.limit(deliveries_per_run) if deliveries_per_run else pending).checkpoint(eager=True)
        if batch.isEmpty():
            break
        # A file delivered twice within the batch: its latest delivery wins.
        chosen = lookup(batch.groupBy("file_name").agg(F.max("landed_at").alias("landed_at")))
        parsed = parse(sales.join(chosen, ["file_name", "landed_at"], "left_semi"), "crm_sales_details")
        run = wh.new_run()
        good = typed_rows(parsed, "crm_sales_details", keep=["landed_at"])
        wh.write(run, INCREMENTAL, "crm_sales_details", good.select(*INCREMENTAL_COLUMNS, F.lit(run).alias("run")))
        wh.write(run, INCREMENTAL, "quarantine", bad_lines(parsed).drop("feed").withColumn("run", F.lit(run)))
        stamp = F.lit(dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
        wh.write(run, INCREMENTAL, "deliveries", batch.select("*", F.lit(run).alias("run"), stamp.alias("loaded_at")))
        wh.publish({f"{INCREMENTAL}/{run}": run})
        runs += 1
    return incremental_sales(wh)


def _published_sales(wh: Warehouse, table: str, schema: str | T.StructType) -> DataFrame:
    """A table of all published incremental runs together."""
    runs = [run for layer, run in wh.published().items() if layer.startswith(f"{INCREMENTAL}/")]
    if not runs:
        return wh.spark.createDataFrame([], schema)
    return wh.spark.read.schema(schema).parquet(*[wh.table_path(run, INCREMENTAL, table) for run in runs])


def incremental_sales(wh: Warehouse, table: str = "crm_sales_details") -> DataFrame:
    """The rows, or the ``quarantine``, of the latest loaded delivery of each sales file."""
    schema = _incremental_schema() if table == "crm_sales_details" else "file_name string, landed_at timestamp_ntz, line_no bigint, reason string, run string"
    log = _published_sales(wh, "deliveries", _DELIVERY)
    latest = F.max(F.struct("landed_at", "run"))
    current = lookup(log.groupBy("file_name").agg(latest.alias("_latest")).select("file_name", "_latest.*"))
    rows = _published_sales(wh, table, schema)
    return rows.join(current, ["file_name", "landed_at", "run"], "left_semi").select(rows.columns).drop("run")


def _incremental_schema() -> T.StructType:
    lineage = [("file_name", T.StringType()), ("line_no", T.LongType()), ("landed_at", T.TimestampNTZType()), ("run", T.StringType())]
    return T.StructType([*BRONZE["crm_sales_details"].fields, *[T.StructField(n, t) for n, t in lineage]])


# --- The same results in plain SQL (DuckDB dialect) ---------------------------------


def _width_sql(table: str, column: str) -> str:
    w = text_width(table, column)
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, "
        f"CAST(length({column}) AS INTEGER) AS chars, count(*) AS rows FROM {table} "
        f"WHERE length({column}) > {w} AND rtrim(substr({column}, {w + 1}), ' ') <> '' "
        f"GROUP BY {column}"
    )


ENFORCE_WIDTHS_SQL = "\nUNION ALL\n".join(
    _width_sql(t, c) for t in FEEDS for c in text_columns(t)
)


def load_audit(spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Refresh the warehouse from the bronze tables and return the audit rows the run recorded.

    One row per layer and table: rows read and written, elapsed seconds,
    status, and the error message and SQLSTATE of a failed step.
    """
    wh = Warehouse(spark, warehouse_dir)
    refresh_warehouse(spark, bronze_dir, wh.root)
    return read_audit(wh).select(
        "layer", "table_name", "rows_read", "rows_written", "seconds", "status", "error", "sqlstate"
    )
