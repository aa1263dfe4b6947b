"""Streaming payment matching on Spark's own watermarks, join state and timers.

Both logs arrive as files, the next one of each per trigger.  Each log's watermark is
the greatest time of its events so far (for the order log, pays only) minus the allowed
disorder; the query's watermark is the smaller of the two.  An event at or below the
watermark that is in force when its trigger starts is late and dropped.

Pays and receipts within the window are paired by a stream-stream join, which forgets
events once no partner can come.  One-to-one reconciliation keeps the undecided events
of each transaction as keyed state with a timer, so a trigger touches only the
transactions that it brings or that fall due.  Both write through Spark's file sink,
which lists a trigger's files only when all are there: nothing is lost or written twice
by a retry or a restart.

Spark's watermark starts at 1970-01-01; events up to then count as late.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ..functions.text import MAX_MS, MIN_MS
from ..operators import payments as ops
from ..session import settings
from . import batches as B

DISORDER_S = 1
# A pause longer than the longest wait: events on its two sides never meet.
QUIET_S = max(ops.PAY_WAIT_S, ops.RECEIPT_WAIT_S) + 1

EVENT_FIELDS = "side string, path string, line_no long, ts long"
OUTCOME_FIELDS = "side string, path string, line_no long, or_id string, ts long, status string, partner_path string, partner_line_no long"

# What the streams need from the session while they run.
STREAM_CONF = {
    # Events are late by the watermark of their own trigger, not by the one before.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    # Triggers without new files would only spend time: what they decide can wait for the next file.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # One state store per task instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def _timed(events: DataFrame, name: str, disorder_s: int) -> DataFrame:
    """``events`` with their time as the watermarked timestamp ``name``."""
    seconds = F.greatest(F.least("ts", F.lit(MAX_MS // 1000)), F.lit(MIN_MS // 1000))
    return events.withColumn(name, F.timestamp_seconds(seconds)).withWatermark(name, f"{disorder_s} seconds")


def _events(order_lines: DataFrame, receipt_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    return ops.pays(ops.parse_order_lines(order_lines)), ops.accepted_receipts(ops.parse_receipt_lines(receipt_lines))


def _start(df: DataFrame, out_dir: str, checkpoint: str, available_now: bool, by: tuple[str, ...] = ()):
    spark = df.sparkSession
    writer = df.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
    writer = writer.partitionBy(*by) if by else writer
    with settings(spark, B.state_conf(spark) | STREAM_CONF):
        return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_interval_join(
    order_lines: DataFrame, receipt_lines: DataFrame, out_dir: str, checkpoint: str, disorder_s: int = DISORDER_S, available_now: bool = True
):
    """Start the interval join on two streams of log lines; pairs are written to ``out_dir``."""
    pays, receipts = _events(order_lines, receipt_lines)
    p, r = _timed(pays, "pay_time", disorder_s).alias("p"), _timed(receipts, "receipt_time", disorder_s).alias("r")
    window = (
        f"p.or_id = r.or_id AND receipt_time >= pay_time - INTERVAL {ops.LOWER_BOUND_S} SECONDS "
        f"AND receipt_time <= pay_time + INTERVAL {ops.UPPER_BOUND_S} SECONDS"
    )
    pairs = p.join(r, F.expr(window)).selectExpr(
        "p.or_id", "user_id", "p.ts AS pay_ts", "pay_equipment", "r.ts AS receipt_ts",
        "p.path AS pay_path", "p.line_no AS pay_line_no", "r.path AS receipt_path", "r.line_no AS receipt_line_no",
    )
    return _start(pairs, out_dir, checkpoint, available_now)


def start_rejects(order_lines: DataFrame, receipt_lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Start the quarantine of lines that do not parse, with their reasons."""
    return _start(ops.line_rejects(order_lines, receipt_lines), out_dir, checkpoint, available_now)


def decide(events: list[tuple]) -> Iterator[tuple]:
    """(event, status, partner) of each of a transaction's events (side, path, line_no, ts), in order.

    At most one event waits: a pay 5 s, a receipt 3 s, inclusive.
    """
    waiting = None
    for event in sorted(events, key=lambda e: (e[3], e[0] != "pay", e[1], e[2])):
        if waiting:
            due = waiting[3] + (ops.PAY_WAIT_S if waiting[0] == "pay" else ops.RECEIPT_WAIT_S)
            if due < event[3]:
                yield waiting, f"unmatched_{waiting[0]}", None
            elif waiting[0] == event[0]:
                yield waiting, "superseded", None
            else:
                yield waiting, "matched", event
                yield event, "matched", waiting
                event = None
        waiting = event
    if waiting:
        yield waiting, f"unmatched_{waiting[0]}", None


def settled(events: list[tuple], watermark_s: float) -> tuple[list[tuple], list[tuple]]:
    """``events`` parted at the last pause that no event above the watermark can fill."""
    events = sorted(events, key=lambda e: e[3])
    for i in range(len(events), 0, -1):
        following = events[i][3] if i < len(events) else None
        quiet_until = events[i - 1][3] + QUIET_S
        if quiet_until <= watermark_s + 1 and (following is None or following >= quiet_until):
            return events[:i], events[i:]
    return [], events


class _Reconciler(StatefulProcessor):
    """The undecided events of one transaction, decided once a pause has passed."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", EVENT_FIELDS)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = [row for part in rows for row in part[["side", "path", "line_no", "ts"]].itertuples(index=False, name=None)]
        old = [tuple(e) for e in self.waiting.get()] if self.waiting.exists() else []
        yield from self._move_on(key, old + new, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.waiting.exists():
            yield from self._move_on(key, [tuple(e) for e in self.waiting.get()], timerValues)

    def close(self) -> None:
        pass

    def _move_on(self, key, events: list[tuple], timers) -> Iterator[pd.DataFrame]:
        done, rest = settled(events, timers.getCurrentWatermarkInMs() // 1000)
        if rest:
            self.waiting.put(rest)
            self.handle.registerTimer(min((rest[-1][3] + QUIET_S) * 1000, MAX_MS))
        else:
            self.waiting.clear()
        if done:
            yield _outcomes(key[0], done)


def _outcomes(or_id: str, events: list[tuple]) -> pd.DataFrame:
    rows = [(*e[:3], or_id, e[3], status, *(partner[1:3] if partner else (None, None))) for e, status, partner in decide(events)]
    found = pd.DataFrame(rows, columns=[f.split()[0] for f in OUTCOME_FIELDS.split(", ")])
    return found.astype({"partner_line_no": "Int64"})


def start_reconcile(
    order_lines: DataFrame, receipt_lines: DataFrame, out_dir: str, checkpoint: str, disorder_s: int = DISORDER_S, available_now: bool = True
):
    """Start one-to-one reconciliation on two streams of log lines.

    Outcomes are written to ``out_dir``, a folder per status.  What the last input leaves
    undecided is state, which :func:`finish_reconcile` decides.
    """
    pays, receipts = (_timed(e, "event_time", disorder_s) for e in _events(order_lines, receipt_lines))
    columns = ["path", "line_no", "or_id", "ts", "event_time"]
    events = pays.select(F.lit("pay").alias("side"), *columns).unionByName(receipts.select(F.lit("receipt").alias("side"), *columns))
    decided = events.groupBy("or_id").transformWithStateInPandas(
        statefulProcessor=_Reconciler(), outputStructType=OUTCOME_FIELDS, outputMode="Append", timeMode="EventTime"
    )
    return _start(decided, out_dir, checkpoint, available_now, by=("status",))


def finish_reconcile(spark: SparkSession, checkpoint: str, final_dir: str) -> None:
    """Decide the events that still wait after the last input, and write them to ``final_dir``."""
    state = spark.read.format("statestore").option("stateVarName", "waiting").load(checkpoint)
    absent = {"user_id": F.lit(None).cast("bigint"), "pay_equipment": F.lit(None).cast("string")}
    waiting = state.select("key.or_id", "list_element.*").withColumns(absent)
    outcomes = ops.outcome_rows(ops.reconcile(waiting))
    outcomes.write.mode("overwrite").partitionBy("status").parquet(final_dir)


def outcomes_output(spark: SparkSession, out_dir: str, final_dir: str | None = None) -> DataFrame:
    """Outcomes that a reconciliation stream has written, with those of its end."""
    folders = [out_dir, *([final_dir] if final_dir else [])]
    parts = [spark.read.schema(OUTCOME_FIELDS).parquet(f).select(*ops.OUTCOME_COLUMNS) for f in folders]
    return parts[0].unionByName(parts[1]) if final_dir else parts[0]


def late_dropped(query) -> int:
    """Late events that a stream dropped, over the triggers whose progress Spark remembers."""
    return sum(o["numRowsDroppedByWatermark"] for p in query.recentProgress for o in p["stateOperators"])


METRIC_FIELDS = "trigger long, side string, watermark long, events long, late_events long, needed_disorder decimal(20,0), greatest_ts long"


def start_late_metrics(
    order_lines: DataFrame, receipt_lines: DataFrame, out_dir: str, checkpoint: str, disorder_s: int = DISORDER_S, available_now: bool = True
):
    """Start counting, per trigger and log, the events that come late, to size the allowed disorder.

    The counts are observed while Spark reads a trigger's lines, so nothing is shuffled or
    kept, and a trigger is one Spark job.  Only each log's greatest time so far goes from
    trigger to trigger; a restarted stream takes it from the rows written last.
    """
    spark = order_lines.sparkSession
    orders, receipts = ops.parse_order_lines(order_lines), ops.parse_receipt_lines(receipt_lines)
    pay_ts = F.when(F.col("reject_reason").isNull() & (F.col("action") == "pay"), F.col("ts"))
    lines = orders.select(F.lit("pay").alias("side"), pay_ts.alias("ts")).unionByName(
        receipts.select(F.lit("receipt").alias("side"), F.when(F.col("reject_reason").isNull(), F.col("ts")).alias("ts"))
    )
    sides = ("pay", "receipt")

    latest = {}  # of the trigger before: its number and each log's greatest time so far

    def measure(batch: DataFrame, batch_id: int) -> None:
        before = dict.fromkeys(sides)
        if batch_id and latest.get("batch") == batch_id - 1:
            before = latest["greatest"]
        elif batch_id:  # after a restart
            last = spark.read.schema(METRIC_FIELDS).json(B.batch_path(out_dir, batch_id - 1))
            before |= {r["side"]: r["greatest_ts"] for r in last.collect()}  # a row per log
        known = None not in before.values()
        undelayed = min(before.values()) if known else None
        late = f"ts <= {undelayed - disorder_s}" if known else "false"
        seen, metrics = Observation(), []
        for s in sides:
            mine = f"CASE WHEN side = '{s}' THEN ts END"
            metrics += [
                f"count_if(side = '{s}') AS {s}_lines", f"count({mine}) AS {s}_events", f"count_if(side = '{s}' AND {late}) AS {s}_late",
                f"min({mine}) AS {s}_first", f"max({mine}) AS {s}_last",
            ]
        batch.observe(seen, *map(F.expr, metrics)).write.format("noop").mode("overwrite").save()
        found, rows, greatest = seen.get, [], {}
        for s in sides:
            first = found[f"{s}_first"]
            greatest[s] = max((t for t in (before[s], found[f"{s}_last"]) if t is not None), default=None)
            needed = max(0, undelayed - first + 1) if known and first is not None else 0
            here = batch_id + 1 if found[f"{s}_lines"] else None  # a log without a file only hands on its greatest time
            rows.append((here, s, undelayed - disorder_s if known else None, found[f"{s}_events"], found[f"{s}_late"], needed, greatest[s]))
        names = [f.split()[0] for f in METRIC_FIELDS.split(", ")]
        B.write_records(spark, [dict(zip(names, r, strict=True)) for r in rows], out_dir, batch_id)
        latest.update(batch=batch_id, greatest=greatest)

    writer = lines.writeStream.foreachBatch(measure).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def late_metrics_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """``trigger, side, watermark, events, late_events, needed_disorder``: a row per file read."""
    rows = spark.read.schema(METRIC_FIELDS).json(out_dir).filter(F.col("trigger").isNotNull())
    return rows.drop("greatest_ts", B.BATCH_COLUMN)
