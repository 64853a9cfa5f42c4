"""Load jobs: bookmarked, since-midnight, day-window and id-chunk backfills, resume.

Each job reads its source once, with the slice bounds as pushed filters,
applies the detail rule (``create_date`` and ``amount >= 10``) and writes
every sink from the same rows.  Safety on rerun and retry comes from the
sinks, not from driver loops:

* a bookmarked load fixes its key range ``(position, hi]`` in the run log
  before reading, gives each sink the rows it lacks in that range, and moves
  the position only after every sink is written;
* day and chunk backfills also add only the rows that the sink lacks in their
  range, so running them again adds what is new in the source and nothing else;
* resume and insert-only syncs start above what the target already holds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermill.functions import meets_min_amount, ntz
from ordermill.operators import audit, extract
from ordermill.operators.summary import to_detail
from ordermill.plans.progress import RunLog
from ordermill.plans.sqltext import with_plain_amounts
from ordermill.schemas import ORDER_COLUMNS
from ordermill.session import new_run_folder
from ordermill.sources.sinks import ParquetSink, Sink
from ordermill.sources.tables import LayeredTable, read_table

BACKFILL_START = dt.datetime(2022, 3, 12)
BACKFILL_AS_OF = dt.datetime(2022, 7, 1, 10, 0, 0)
MIDNIGHT_AS_OF = dt.datetime(2022, 6, 20, 10, 0, 0)
CHUNK_STEP = 50000


class SinkFailure(RuntimeError):
    """Raised on purpose after a named sink, to exercise recovery."""


def _kept_count():
    return F.count_if(F.coalesce(meets_min_amount(), F.lit(False)))


def bookmarked_load(spark: SparkSession, source: DataFrame, sinks: Sequence, log: RunLog,
                    job: str, source_name: str, key: str = "order_id",
                    fail_after: str | None = None, persist_batch: bool = False,
                    hi_key: int | None = None) -> dict:
    """Load source rows past the job's committed position into every sink, then commit.

    1. The position comes from the run log; the upper bound ``hi`` is the
       source's highest key above it, fixed before reading, so a re-read after
       a lost executor returns the same rows.
    2. The range is recorded as pending; one observation counts rows read and
       rows kept during the first write.
    3. Each sink gets the rows it does not already hold in the range, repeats
       counted, so a retry after a failure fills only the gaps.
    4. The run is committed with its counts, which moves the position to
       ``hi``.  A run that finds nothing above the position writes nothing.

    Every sink reads the fixed range anew.  ``persist_batch=True`` keeps it on
    the executors instead, for a small range of a source that is slow to read.
    ``hi_key`` gives the upper bound directly, for sources that cannot compute
    a maximum cheaply (Spark's JDBC source does not push ``max`` down; take it
    from ``jdbc_max_key`` instead).
    """
    pos = log.position(job)
    if hi_key is None:
        hi = extract.after_position(source, pos, key).agg(F.max(key)).first()[0]
    else:
        hi = hi_key if pos is None or hi_key > pos else None
    if hi is None:
        return {"run_id": None, "lo": pos, "hi": pos, "rows_read": 0, "rows_written": 0}
    run_id = log.begin(job, source_name, ",".join(s.name for s in sinks), pos, hi)
    obs = Observation(f"{job}-{run_id}")
    batch = extract.after_position(source, pos, key, upto=hi)
    counted = batch.observe(obs, F.count(F.lit(1)).alias("rows_read"), _kept_count().alias("rows_written"))
    detail = to_detail(counted)
    in_range = F.col(key) <= F.lit(hi)
    if pos is not None:
        in_range = in_range & (F.col(key) > F.lit(pos))
    if persist_batch:
        detail = detail.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for sink in sinks:
            sink.append_missing(detail, in_range)
            if fail_after == sink.name:
                raise SinkFailure(f"stopped after writing {sink.name}")
        metrics = obs.get
        log.finish(run_id, "committed", metrics["rows_read"], metrics["rows_written"])
        return {"run_id": run_id, "lo": pos, "hi": hi, **metrics}
    except Exception as err:
        # Counts exist only once a write has run; reading them otherwise would wait forever.
        read = obs.get.get("rows_read") if isinstance(err, SinkFailure) else None
        log.finish(run_id, "failed", read)
        raise
    finally:
        if persist_batch:
            detail.unpersist()


def day_window_backfill(source: DataFrame, sink: Sink, start=BACKFILL_START,
                        as_of=BACKFILL_AS_OF, step: dt.timedelta = extract.DAY,
                        audit_sink: Sink | None = None) -> None:
    """Backfill ``[start, midnight(as_of))`` one window at a time, in one pass.

    One read covers every window; empty days do not end the load.  Rows the
    sink already holds in the range are not added again.  The per-window audit
    (empty windows included) is appended to ``audit_sink`` when given.
    """
    rows = extract.day_windows(source, start, as_of, step).drop("window_start", "window_end")
    lo, hi = extract._as_datetime(start), extract.midnight(as_of)
    # the dates let a sink that is split by day skip the folders of other days
    in_range = (F.col("create_time") >= ntz(lo)) & (F.col("create_time") < ntz(hi)) & F.col("create_date").between(lo.date(), hi.date())
    detail = to_detail(rows)
    added = sink.append_missing(detail, in_range)
    if audit_sink is not None:
        audit_sink.append(audit.audit_by_window(source, start, as_of, step, written=None if added is detail else added))


def id_chunk_backfill(source: DataFrame, sink: Sink, key: str = "order_id", start: int = 0,
                      step: int = CHUNK_STEP, stop_at_gap: bool = False,
                      audit_sink: Sink | None = None) -> None:
    """Backfill id chunks ``[start + k*step, start + (k+1)*step)`` in one pass.

    All chunks up to the highest key load, empty ones passed over; with
    ``stop_at_gap`` only the chunks before the first empty one load, as a
    loop that stops at an empty chunk would.  Rows the sink already holds in
    the loaded range are not added again.
    """
    if stop_at_gap:
        stop = extract.first_empty_chunk(source, key, start, step).select("first_missing_id").scalar()
        rows = source.filter((F.col(key) >= start) & (F.col(key) < stop))
        in_range = (F.col(key) >= start) & (F.col(key) < stop)
    else:
        rows = source.filter(F.col(key) >= start)
        in_range = F.col(key) >= start
    detail = to_detail(rows)
    added = sink.append_missing(detail, in_range)
    if audit_sink is not None:
        report = audit.audit_by_chunk(source, key, start, step, written=None if added is detail else added)
        if stop_at_gap:
            report = report.filter(F.col("chunk_lo") < stop)
        audit_sink.append(report)


def resume_load(source: DataFrame, target: LayeredTable, key: str = "order_id",
                inclusive: bool = False) -> DataFrame:
    """Append source rows above the target's highest key (or at it, if ``inclusive``).

    Returns the appended rows.  An empty or missing target takes every source row.
    """
    held = target.read()
    rows = source if held is None else extract.above_watermark(source, held, key, inclusive)
    return target.append(to_detail(rows))


def run_detail_job(spark: SparkSession, source: DataFrame, strategy: str, sinks: Sequence,
                   log: RunLog | None = None, job: str = "detail", fail_after: str | None = None, **params):
    """Run one detail load by strategy name.

    ``bookmark``: rows past the job's committed position (``log`` required, ``hi_key`` optional);
    ``since_midnight``: rows created since midnight of ``as_of``;
    ``day_window``: days from ``start`` to midnight of ``as_of``;
    ``id_chunk``: id chunks from ``start`` by ``step`` (``stop_at_gap`` optional);
    ``resume``: rows above the highest key of the sink that is furthest behind (``inclusive`` optional).

    Every sink gets the rows it lacks in the loaded range, so a run after one
    that failed between two sinks, and any further run, leaves each row in all
    sinks as often as the source has it.  ``fail_after`` names a sink after
    which the run fails on purpose, to exercise that.
    """
    if strategy == "bookmark":
        return bookmarked_load(spark, source, sinks, log, job, params.get("source_name", "source"),
                               params.get("key", "order_id"), fail_after=fail_after, hi_key=params.get("hi_key"))
    key = params.get("key", "order_id")
    if strategy == "since_midnight":
        rows, midnight = to_detail(extract.since_midnight(source, params["as_of"])), extract.midnight(params["as_of"])
        in_range = (F.col("create_time") >= ntz(midnight)) & (F.col("create_date") >= F.lit(midnight.date()))
        load = lambda sink: sink.append_missing(rows, in_range)
    elif strategy == "day_window":
        load = lambda sink: day_window_backfill(source, sink, params.get("start", BACKFILL_START), params["as_of"])
    elif strategy == "id_chunk":
        load = lambda sink: id_chunk_backfill(source, sink, key, params.get("start", 0), params.get("step", CHUNK_STEP),
                                              params.get("stop_at_gap", False))
    elif strategy == "resume":
        above = _beyond_all(spark, sinks, key, params.get("inclusive", False))
        rows = to_detail(source.filter(above))
        load = lambda sink: sink.append_missing(rows, above)
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    for sink in sinks:
        load(sink)
        if fail_after == sink.name:
            raise SinkFailure(f"stopped after writing {sink.name}")
    return None


def _beyond_all(spark: SparkSession, sinks: Sequence, key: str, inclusive: bool):
    """True for keys that at least one sink hasn't reached yet.

    The bound is fixed before the first write, so that all sinks get the same
    rows, and the sink that is furthest behind sets it, so that one which missed
    an earlier load catches up.
    """
    tops = []
    for sink in sinks:
        held = sink.read(spark)
        tops.append(None if held is None else held.agg(F.max(key)).first()[0])
    if None in tops:
        return F.lit(True)
    return F.col(key) >= min(tops) if inclusive else F.col(key) > min(tops)


# ---------------------------------------------------------------- queries

def _order_source(spark, root):
    return read_table(spark, root, "shop_orders")


def _detail_sinks(run: str):
    warehouse = ParquetSink(f"{run}/warehouse/order_dwd_ex", name="warehouse")
    lake = ParquetSink(f"{run}/lake/order_dwd", partition_by=("create_date",), name="lake")
    return warehouse, lake


def bookmarked_detail_load(spark: SparkSession, root: str) -> DataFrame:
    """Load shop_orders past the orders_to_wh job's committed position into both sinks."""
    run = new_run_folder(spark, "bookmarked-load")
    log = RunLog(spark, f"{run}/runs", history=read_table(spark, root, "load_runs"))
    warehouse, lake = _detail_sinks(run)
    bookmarked_load(spark, _order_source(spark, root), [warehouse, lake], log,
                    job="orders_to_wh", source_name="shop_orders")
    return _read_or_empty(spark, warehouse, _order_source(spark, root))


def _read_or_empty(spark, sink, source: DataFrame) -> DataFrame:
    df = sink.read(spark)
    if df is None:
        return to_detail(source).limit(0)
    return df


BOOKMARKED_DETAIL_LOAD_SQL = with_plain_amounts("""
SELECT *, CAST(create_time AS DATE) AS create_date FROM shop_orders
WHERE amount >= 10 AND order_id > coalesce((
  SELECT hi_key FROM load_runs WHERE job = 'orders_to_wh' AND state = 'committed' AND hi_key IS NOT NULL
  ORDER BY run_id DESC LIMIT 1), -9223372036854775808)
""")


RECOVERY_SCHEMA = "sink string, rows long, expected_rows long, extra_rows long, missing_rows long"


def failure_between_sinks_recovery(spark: SparkSession, root: str) -> DataFrame:
    """A bookmarked load that fails after its first sink, then its retry.

    Returns one row per sink: rows it holds after the retry, rows the source
    range should give, and rows held more than once beyond the source's own
    repeats (0 when the retry filled only the gap).
    """
    run = new_run_folder(spark, "sink-recovery")
    log = RunLog(spark, f"{run}/runs", history=read_table(spark, root, "load_runs"))
    warehouse, lake = _detail_sinks(run)
    source = _order_source(spark, root)
    try:
        bookmarked_load(spark, source, [warehouse, lake], log, "orders_to_wh", "shop_orders",
                        fail_after="warehouse")
    except SinkFailure:
        pass
    result = bookmarked_load(spark, source, [warehouse, lake], log, "orders_to_wh", "shop_orders")
    if result["hi"] is None:  # nothing in the source, so neither sink exists
        return spark.createDataFrame([(s.name, 0, 0, 0, 0) for s in (warehouse, lake)], RECOVERY_SCHEMA)
    expected = to_detail(extract.after_position(source, result["lo"], "order_id", upto=result["hi"]))
    want = expected.groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("_want"))
    frames = []
    for sink in (warehouse, lake):
        got = (sink.read(spark).select(*ORDER_COLUMNS).groupBy(*ORDER_COLUMNS)
               .agg(F.count(F.lit(1)).alias("_got")).select(*[F.col(c).alias(f"g_{c}") for c in ORDER_COLUMNS], "_got"))
        same = None
        for c in ORDER_COLUMNS:
            eq = F.col(c).eqNullSafe(F.col(f"g_{c}"))
            same = eq if same is None else same & eq
        cmp = want.join(got, same, "full").fillna(0, ["_want", "_got"])
        frames.append(cmp.agg(F.lit(sink.name).alias("sink"),
                              F.sum("_got").cast("bigint").alias("rows"),
                              F.sum("_want").cast("bigint").alias("expected_rows"),
                              F.sum(F.greatest(F.col("_got") - F.col("_want"), F.lit(0))).cast("bigint")
                              .alias("extra_rows"),
                              F.sum(F.greatest(F.col("_want") - F.col("_got"), F.lit(0))).cast("bigint")
                              .alias("missing_rows")))
    return frames[0].unionByName(frames[1])


def since_midnight_detail_load(spark: SparkSession, root: str) -> DataFrame:
    """Load orders created since midnight of the run day into both detail sinks."""
    run = new_run_folder(spark, "since-midnight")
    warehouse, lake = _detail_sinks(run)
    rows = to_detail(extract.since_midnight(_order_source(spark, root), MIDNIGHT_AS_OF))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    warehouse.append(rows)
    lake.append(rows)
    rows.unpersist()
    return _read_or_empty(spark, warehouse, _order_source(spark, root))


SINCE_MIDNIGHT_DETAIL_LOAD_SQL = with_plain_amounts("""
SELECT *, CAST(create_time AS DATE) AS create_date FROM shop_orders
WHERE create_time >= TIMESTAMP '2022-06-20 00:00:00' AND amount >= 10
""")


def day_window_backfill_load(spark: SparkSession, root: str) -> DataFrame:
    """Backfill orders_ex by day from 2022-03-12 to midnight of 2022-07-01, with audit."""
    run = new_run_folder(spark, "day-backfill")
    sink = ParquetSink(f"{run}/warehouse/order_dwd_ex", partition_by=("create_date",), name="warehouse")
    source = read_table(spark, root, "orders_ex")
    day_window_backfill(source, sink, audit_sink=ParquetSink(f"{run}/audit", name="audit"))
    return _read_or_empty(spark, sink, source).select(*source.columns, "create_date")


DAY_WINDOW_BACKFILL_LOAD_SQL = with_plain_amounts("""
SELECT *, CAST(create_time AS DATE) AS create_date FROM orders_ex
WHERE create_time >= TIMESTAMP '2022-03-12 00:00:00' AND create_time < TIMESTAMP '2022-07-01 00:00:00'
  AND amount >= 10
""")


def id_chunk_backfill_load(spark: SparkSession, root: str) -> DataFrame:
    """Backfill orders_ex in 50,000-id chunks from 0 to the highest id, with audit."""
    run = new_run_folder(spark, "chunk-backfill")
    sink = ParquetSink(f"{run}/warehouse/order_dwd_ex2", partition_by=("create_date",), name="warehouse")
    source = read_table(spark, root, "orders_ex")
    id_chunk_backfill(source, sink, audit_sink=ParquetSink(f"{run}/audit", name="audit"))
    return _read_or_empty(spark, sink, source).select(*source.columns, "create_date")


ID_CHUNK_BACKFILL_LOAD_SQL = with_plain_amounts("""
SELECT *, CAST(create_time AS DATE) AS create_date FROM orders_ex WHERE order_id >= 0 AND amount >= 10
""")


def id_chunk_backfill_stop_at_gap(spark: SparkSession, root: str) -> DataFrame:
    """Id-chunk backfill that stops at the first chunk holding no source row."""
    run = new_run_folder(spark, "chunk-backfill-gap")
    sink = ParquetSink(f"{run}/warehouse/order_dwd_ex2", partition_by=("create_date",), name="warehouse")
    source = read_table(spark, root, "orders_ex")
    id_chunk_backfill(source, sink, stop_at_gap=True, audit_sink=ParquetSink(f"{run}/audit", name="audit"))
    return _read_or_empty(spark, sink, source).select(*source.columns, "create_date")


ID_CHUNK_BACKFILL_STOP_AT_GAP_SQL = with_plain_amounts(f"""
WITH chunks AS (SELECT DISTINCT order_id // {CHUNK_STEP} AS c FROM orders_ex WHERE order_id >= 0),
stop AS (SELECT min(k) AS k FROM (SELECT 0 AS k UNION ALL SELECT c + 1 FROM chunks)
         WHERE k NOT IN (SELECT c FROM chunks))
SELECT *, CAST(create_time AS DATE) AS create_date FROM orders_ex
WHERE order_id >= 0 AND order_id < (SELECT k FROM stop) * {CHUNK_STEP} AND amount >= 10
""")


def _target(spark, root, run) -> LayeredTable:
    return LayeredTable(spark, [f"{root.rstrip('/')}/detail_target.parquet"], f"{run}/detail_appends")


def resume_detail_load(spark: SparkSession, root: str) -> DataFrame:
    """Append orders_ex rows above the detail table's highest order id."""
    run = new_run_folder(spark, "resume")
    return resume_load(read_table(spark, root, "orders_ex"), _target(spark, root, run))


RESUME_DETAIL_LOAD_SQL = with_plain_amounts("""
SELECT *, CAST(create_time AS DATE) AS create_date FROM orders_ex
WHERE amount >= 10 AND (order_id > (SELECT max(order_id) FROM detail_target)
                        OR (SELECT max(order_id) FROM detail_target) IS NULL)
""")


def resume_detail_load_inclusive(spark: SparkSession, root: str) -> DataFrame:
    """Resume from the target's highest order id inclusive, so the boundary order loads again."""
    run = new_run_folder(spark, "resume-inclusive")
    return resume_load(read_table(spark, root, "orders_ex"), _target(spark, root, run), inclusive=True)


RESUME_DETAIL_LOAD_INCLUSIVE_SQL = with_plain_amounts("""
SELECT *, CAST(create_time AS DATE) AS create_date FROM orders_ex
WHERE amount >= 10 AND (order_id >= (SELECT max(order_id) FROM detail_target)
                        OR (SELECT max(order_id) FROM detail_target) IS NULL)
""")


def two_sink_load_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Five loads by as many strategies, each failing once between its two sinks and then run twice; what the sinks hold.

    Returns the rows and their amount per load, sink and creation date.
    """
    run = new_run_folder(spark, "two-sinks")
    orders, orders_ex = _order_source(spark, root), read_table(spark, root, "orders_ex")
    log = RunLog(spark, f"{run}/runs", history=read_table(spark, root, "load_runs"))
    loads = {
        "bookmarked_detail_load": (orders, "bookmark", {"log": log, "job": "orders_to_wh", "source_name": "shop_orders"}),
        "since_midnight_detail_load": (orders, "since_midnight", {"as_of": MIDNIGHT_AS_OF}),
        "day_window_backfill_load": (orders_ex, "day_window", {"as_of": BACKFILL_AS_OF}),
        "id_chunk_backfill_load": (orders_ex, "id_chunk", {}),
        "resume_detail_load": (orders_ex, "resume", {}),
    }
    report = None
    for load, (source, strategy, params) in loads.items():
        sinks = [ParquetSink(f"{run}/{load}/warehouse", name="warehouse"),
                 ParquetSink(f"{run}/{load}/parquet", partition_by=("create_date",), name="parquet")]
        if strategy == "resume":
            for sink in sinks:
                sink.append(read_table(spark, root, "detail_target"))
        for fail_after in ("warehouse", None, None):
            try:
                run_detail_job(spark, source, strategy, sinks, fail_after=fail_after, **params)
            except SinkFailure:
                pass
        for sink in sinks:
            held = (_read_or_empty(spark, sink, source).groupBy("create_date").agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount"))
                    .select(F.lit(load).alias("load"), F.lit(sink.name).alias("sink"), "create_date", "rows", "amount"))
            report = held if report is None else report.union(held)
    return report


TWO_SINK_LOAD_RECOVERY_SQL = with_plain_amounts("""
WITH loaded AS (
  SELECT 'bookmarked_detail_load' AS load, amount, create_time FROM shop_orders WHERE order_id > coalesce((
    SELECT hi_key FROM load_runs WHERE job = 'orders_to_wh' AND state = 'committed' AND hi_key IS NOT NULL
    ORDER BY run_id DESC LIMIT 1), -9223372036854775808)
  UNION ALL SELECT 'since_midnight_detail_load', amount, create_time FROM shop_orders WHERE create_time >= TIMESTAMP '2022-06-20'
  UNION ALL SELECT 'day_window_backfill_load', amount, create_time FROM orders_ex
            WHERE create_time >= TIMESTAMP '2022-03-12' AND create_time < TIMESTAMP '2022-07-01'
  UNION ALL SELECT 'id_chunk_backfill_load', amount, create_time FROM orders_ex WHERE order_id >= 0
  UNION ALL SELECT 'resume_detail_load', amount, create_time FROM orders_ex
            WHERE order_id > coalesce((SELECT max(order_id) FROM detail_target), -9223372036854775808)),
held AS (SELECT load, CAST(create_time AS DATE) AS create_date, amount FROM loaded WHERE amount >= 10
         UNION ALL SELECT 'resume_detail_load', create_date, amount FROM detail_target)
SELECT load, sink, create_date, count(*) AS rows, sum(amount) AS amount
FROM held, (VALUES ('warehouse'), ('parquet')) AS sinks(sink) GROUP BY load, sink, create_date
""")
