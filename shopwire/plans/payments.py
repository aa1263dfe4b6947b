"""Payment reconciliation queries and jobs over the order and receipt logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..functions.storage import stored
from ..operators import payments as ops
from ..sources import tables
from ..sources.topics import console


def order_log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order log line parsed into user, action, transaction and time, or rejected."""
    return ops.parse_order_lines(tables.order_log(spark, tables_dir))


def receipt_log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every receipt log line parsed into transaction, equipment and time, or rejected."""
    return ops.parse_receipt_lines(tables.receipt_log(spark, tables_dir))


def payment_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order and receipt lines that do not parse, with the raw line and reason."""
    return ops.line_rejects(tables.order_log(spark, tables_dir), tables.receipt_log(spark, tables_dir))


def pay_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted order events whose action is exactly ``pay``."""
    return ops.pays(order_log_scan(spark, tables_dir))


def _events(spark: SparkSession, tables_dir: str):
    return pay_filter(spark, tables_dir), ops.accepted_receipts(receipt_log_scan(spark, tables_dir))


def pay_interval_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pay with every receipt of its transaction from 3 s before to 5 s after it."""
    p, r = _events(spark, tables_dir)
    return ops.interval_join(p, r)


def payment_outer_interval_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interval-join pairs plus every pay and receipt without a partner in the window."""
    p, r = _events(spark, tables_dir)
    return ops.outer_interval_join(p, r)


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    p, r = _events(spark, tables_dir)
    # Every event is one line, so the line counts bound the events per id.
    bound = tables.order_log(spark, tables_dir).count() + tables.receipt_log(spark, tables_dir).count()
    return ops.reconcile(ops.payment_events(p, r), events_bound=bound)


def reconcile_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pay and receipt decided one-to-one: matched, superseded or unmatched."""
    return ops.outcome_rows(_outcomes(spark, tables_dir))


def pay_matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched pay-receipt pairs of the one-to-one reconciliation, each once."""
    return ops.matched_pairs(_outcomes(spark, tables_dir))


def unmatched_pays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pays that found no receipt within 5 s."""
    o = _outcomes(spark, tables_dir)
    return o.filter(F.col("status") == "unmatched_pay").select(
        "path", "line_no", "user_id", "or_id", "ts"
    )


def unmatched_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts that found no pay within 3 s."""
    o = _outcomes(spark, tables_dir)
    return o.filter(F.col("status") == "unmatched_receipt").select(
        "path", "line_no", "or_id", "pay_equipment", "ts"
    )


def superseded_payment_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events replaced by a newer event of the same side before any match."""
    o = _outcomes(spark, tables_dir)
    return o.filter(F.col("status") == "superseded").select(
        "side", "path", "line_no", "or_id", "ts", "by_path", "by_line_no"
    )


def reconcile_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per UTC day, side and outcome."""
    return ops.daily_summary(_outcomes(spark, tables_dir))


def reconcile_by_equipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt outcomes and their share per payment equipment."""
    return ops.by_equipment(_outcomes(spark, tables_dir))


def receipt_delay_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched pairs per receipt delay in seconds."""
    return ops.delay_distribution(pay_matched(spark, tables_dir))


def receipt_delay_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily pair count and approximate p50/p90/p99 receipt delay of interval-join pairs."""
    return ops.delay_quantiles(pay_interval_join(spark, tables_dir))


def late_payment_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pays and receipts that a stream reading one hour file of each log per
    trigger, with 1 s of allowed disorder, drops as late."""
    p, r = _events(spark, tables_dir)
    return ops.late_events(
        p, r, tables.order_log(spark, tables_dir), tables.receipt_log(spark, tables_dir)
    )


def payment_interval_match_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Batch job: parse both logs, quarantine bad lines, write and return the
    interval-join pairs.

    Writes ``<out>/rejects`` and ``<out>/pairs`` as Parquet; returns the
    pairs read back from what was written.
    """
    out = out_dir or session.run_dir(spark, "payment_interval_match")
    payment_log_rejects(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/rejects")
    pay_interval_join(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/pairs")
    return spark.read.parquet(f"{out}/pairs")


def payment_reconcile_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Batch job: one-to-one reconciliation of pays and receipts.

    Quarantines bad lines, then writes the outcomes once, partitioned by
    status, so matched, unmatched pays, unmatched receipts and superseded
    events each land in their own folder; matched pairs are written once each
    to ``<out>/pairs``.  Returns every outcome row.
    """
    out = out_dir or session.run_dir(spark, "payment_reconcile")
    payment_log_rejects(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/rejects")
    outcomes = _outcomes(spark, tables_dir)
    outcomes.write.mode("overwrite").partitionBy("status").parquet(f"{out}/outcomes")
    written = spark.read.parquet(f"{out}/outcomes")
    ops.matched_pairs(written).write.mode("overwrite").parquet(f"{out}/pairs")
    return written.select(*ops.OUTCOME_COLUMNS)


REPORT_COLUMNS = ["label", *ops.PAIR_COLUMNS]


def reconcile_console_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print the reconciliation under the labels matched, unmatched pays and unmatched receipts.

    Every record is printed in full.  Returns what was printed.
    """
    outcomes = stored(_outcomes(spark, tables_dir), "console-outcomes")
    pay = {"pay_ts": F.col("ts"), "pay_path": F.col("path"), "pay_line_no": F.col("line_no")}
    receipt = {"receipt_ts": F.col("ts"), "receipt_path": F.col("path"), "receipt_line_no": F.col("line_no")}
    alone = lambda status, own: outcomes.filter(F.col("status") == status).select(
        "or_id", "user_id", "pay_equipment", *[c.alias(n) for n, c in own.items()]
    )
    parts = {
        "matched": ops.matched_pairs(outcomes),
        "unmatched pays": alone("unmatched_pay", pay),
        "unmatched receipts": alone("unmatched_receipt", receipt),
    }
    report = None
    for label, rows in parts.items():
        console(rows, label)
        rows = rows.withColumn("label", F.lit(label))
        report = rows if report is None else report.unionByName(rows, allowMissingColumns=True)
    return report.select(*REPORT_COLUMNS)
