"""Payment logs: parsing, the pay filter, interval joins and one-to-one reconciliation.

Order lines are ``user_id,action,or_id,ts`` and receipt lines
``or_id,pay_equipment,ts`` (epoch seconds).  Each parsed line is one event;
repeated lines stay separate events, identified by ``(path, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.joins import broadcast_if_small
from ..functions.text import day_of_seconds, fail_on, split_fields, strict_bigint

# A receipt pairs with a pay of the same transaction when it is stamped from
# LOWER_BOUND_S seconds before to UPPER_BOUND_S seconds after it, inclusive.
LOWER_BOUND_S = 3
UPPER_BOUND_S = 5
# One-to-one matching: how long a waiting pay or receipt stays open (inclusive).
PAY_WAIT_S = 5
RECEIPT_WAIT_S = 3
# Width of the time buckets that bound the interval join per transaction; it
# must be at least the window width so a pay's window spans two buckets at most.
BUCKET_S = 10

PAIR_COLUMNS = [
    "or_id",
    "user_id",
    "pay_ts",
    "pay_equipment",
    "receipt_ts",
    "pay_path",
    "pay_line_no",
    "receipt_path",
    "receipt_line_no",
]
OUTCOME_COLUMNS = [
    "side",
    "path",
    "line_no",
    "or_id",
    "ts",
    "status",
    "partner_path",
    "partner_line_no",
]


LONG_MAX = 9_223_372_036_854_775_807
LONG_MIN = -9_223_372_036_854_775_808


def _plus(ts: Column, n) -> Column:
    """``ts + n`` (``n`` a non-negative int or column) saturating at the 64-bit
    maximum; exact for comparisons, as every time fits in 64 bits."""
    n = F.lit(n) if isinstance(n, int) else n
    return F.when(ts > F.lit(LONG_MAX) - n, F.lit(LONG_MAX)).otherwise(ts + n)


def _minus(ts: Column, n: int) -> Column:
    """``ts - n`` saturating at the 64-bit minimum."""
    return F.when(ts < F.lit(LONG_MIN + n), F.lit(LONG_MIN)).otherwise(ts - n)


def _reject(n_fields_needed: int, fields: Column, numbers: list[Column]) -> Column:
    bad_number = F.lit(False)
    for n in numbers:
        bad_number = bad_number | strict_bigint(n).isNull()
    return (
        F.when(F.size(fields) < n_fields_needed, F.lit("too_few_fields"))
        .when(bad_number, F.lit("bad_number"))
        .otherwise(F.lit(None).cast("string"))
    )


def parse_order_lines(lines: DataFrame, keep_line: bool = False, strict: bool = False) -> DataFrame:
    """Order lines -> ``path, line_no, user_id, action, or_id, ts, reject_reason``.

    A line needs four fields once trailing empty fields are dropped; user and
    time must be plain 64-bit integers.  Text is kept exactly; extra fields are
    ignored.  A rejected line has NULL parsed columns; with ``strict`` it
    fails the query instead.
    """
    f = split_fields(F.col("line"))
    reason = _reject(4, f, [F.get(f, 0), F.get(f, 3)])
    reason = fail_on(reason, "order line") if strict else reason
    ok = reason.isNull()
    return lines.select(
        "path",
        "line_no",
        F.when(ok, strict_bigint(F.get(f, 0))).alias("user_id"),
        F.when(ok, F.get(f, 1)).alias("action"),
        F.when(ok, F.get(f, 2)).alias("or_id"),
        F.when(ok, strict_bigint(F.get(f, 3))).alias("ts"),
        reason.alias("reject_reason"),
        *(["line"] if keep_line else []),
    )


def parse_receipt_lines(lines: DataFrame, keep_line: bool = False, strict: bool = False) -> DataFrame:
    """Receipt lines -> ``path, line_no, or_id, pay_equipment, ts, reject_reason``."""
    f = split_fields(F.col("line"))
    reason = _reject(3, f, [F.get(f, 2)])
    reason = fail_on(reason, "receipt line") if strict else reason
    ok = reason.isNull()
    return lines.select(
        "path",
        "line_no",
        F.when(ok, F.get(f, 0)).alias("or_id"),
        F.when(ok, F.get(f, 1)).alias("pay_equipment"),
        F.when(ok, strict_bigint(F.get(f, 2))).alias("ts"),
        reason.alias("reject_reason"),
        *(["line"] if keep_line else []),
    )


def line_rejects(order_lines: DataFrame, receipt_lines: DataFrame) -> DataFrame:
    """Unparsable lines of both logs: ``log, path, line_no, reason, line``."""

    def rejects(lines: DataFrame, parse, log: str) -> DataFrame:
        return (
            parse(lines, keep_line=True)
            .filter(F.col("reject_reason").isNotNull())
            .select(
                F.lit(log).alias("log"),
                "path",
                "line_no",
                F.col("reject_reason").alias("reason"),
                "line",
            )
        )

    return rejects(order_lines, parse_order_lines, "order").unionByName(
        rejects(receipt_lines, parse_receipt_lines, "receipt")
    )


def pays(orders: DataFrame) -> DataFrame:
    """Accepted order events whose action is exactly ``pay``."""
    return orders.filter(F.col("reject_reason").isNull() & (F.col("action") == "pay")).select(
        "path", "line_no", "user_id", "or_id", "ts"
    )


def accepted_receipts(receipts: DataFrame) -> DataFrame:
    return receipts.filter(F.col("reject_reason").isNull()).select(
        "path", "line_no", "or_id", "pay_equipment", "ts"
    )


def interval_join(
    pay_events: DataFrame,
    receipt_events: DataFrame,
    lower_s: int = LOWER_BOUND_S,
    upper_s: int = UPPER_BOUND_S,
    keep: list[str] | tuple = (),
) -> DataFrame:
    """Every (pay, receipt) of one transaction with
    ``pay_ts - lower_s <= receipt_ts <= pay_ts + upper_s``.

    The equi-key is the transaction plus a time bucket: each receipt falls in
    one bucket and each pay is listed under the (at most two) buckets its
    window touches, so a busy transaction id is split by time and no pair is
    found twice.  ``keep`` names extra columns of either side to carry along.
    """
    width = max(BUCKET_S, lower_s + upper_s)
    pay_keep = [c for c in keep if c in pay_events.columns]
    receipt_keep = [c for c in keep if c in receipt_events.columns]
    p = pay_events.select(
        F.col("or_id"),
        F.col("user_id"),
        F.col("ts").alias("pay_ts"),
        F.col("path").alias("pay_path"),
        F.col("line_no").alias("pay_line_no"),
        *pay_keep,
        F.explode(
            F.sequence(
                F.floor(_minus(F.col("ts"), lower_s) / width),
                F.floor(_plus(F.col("ts"), upper_s) / width),
            )
        ).alias("bucket"),
    )
    r = receipt_events.select(
        F.col("or_id").alias("r_or_id"),
        F.col("pay_equipment"),
        F.col("ts").alias("receipt_ts"),
        F.col("path").alias("receipt_path"),
        F.col("line_no").alias("receipt_line_no"),
        *receipt_keep,
        F.floor(F.col("ts") / width).alias("r_bucket"),
    )
    cond = (
        (p["or_id"] == r["r_or_id"])
        & (p["bucket"] == r["r_bucket"])
        & r["receipt_ts"].between(
            _minus(p["pay_ts"], lower_s), _plus(p["pay_ts"], upper_s)
        )
    )
    return p.join(r, cond, "inner").select(*PAIR_COLUMNS, *pay_keep, *receipt_keep)


def outer_interval_join(
    pay_events: DataFrame,
    receipt_events: DataFrame,
    lower_s: int = LOWER_BOUND_S,
    upper_s: int = UPPER_BOUND_S,
) -> DataFrame:
    """Pairs of :func:`interval_join`, plus each pay and each receipt that has
    no partner in the window, with the other side's columns NULL."""
    pairs = interval_join(pay_events, receipt_events, lower_s, upper_s)
    lone_pays = pay_events.join(
        pairs.select(F.col("pay_path").alias("path"), F.col("pay_line_no").alias("line_no")),
        ["path", "line_no"],
        "left_anti",
    ).select(
        "or_id",
        "user_id",
        F.col("ts").alias("pay_ts"),
        F.lit(None).cast("string").alias("pay_equipment"),
        F.lit(None).cast("bigint").alias("receipt_ts"),
        F.col("path").alias("pay_path"),
        F.col("line_no").alias("pay_line_no"),
        F.lit(None).cast("string").alias("receipt_path"),
        F.lit(None).cast("bigint").alias("receipt_line_no"),
    )
    lone_receipts = receipt_events.join(
        pairs.select(F.col("receipt_path").alias("path"), F.col("receipt_line_no").alias("line_no")),
        ["path", "line_no"],
        "left_anti",
    ).select(
        "or_id",
        F.lit(None).cast("bigint").alias("user_id"),
        F.lit(None).cast("bigint").alias("pay_ts"),
        "pay_equipment",
        F.col("ts").alias("receipt_ts"),
        F.lit(None).cast("string").alias("pay_path"),
        F.lit(None).cast("bigint").alias("pay_line_no"),
        F.col("path").alias("receipt_path"),
        F.col("line_no").alias("receipt_line_no"),
    )
    return pairs.unionByName(lone_pays).unionByName(lone_receipts)


def payment_events(pay_events: DataFrame, receipt_events: DataFrame) -> DataFrame:
    """Pays and receipts as one event table with a ``side`` column."""
    p = pay_events.select(
        F.lit("pay").alias("side"),
        "path",
        "line_no",
        "or_id",
        "ts",
        "user_id",
        F.lit(None).cast("string").alias("pay_equipment"),
    )
    r = receipt_events.select(
        F.lit("receipt").alias("side"),
        "path",
        "line_no",
        "or_id",
        "ts",
        F.lit(None).cast("bigint").alias("user_id"),
        "pay_equipment",
    )
    return p.unionByName(r)


# A transaction id with more events than this is split into independent
# groups before its window is sorted (see ``_split_busy_keys``).
BUSY_KEY_EVENTS = 100_000
# Time span used to find quiet gaps inside a busy transaction id.
SPAN_S = 3600


def _split_busy_keys(events: DataFrame, gap_s: int, busy_events: int) -> DataFrame:
    """``events`` plus ``_grp``: events of one id in different groups never
    interact.

    Two consecutive events of one id more than ``gap_s`` apart (the longest
    wait) cannot link, supersede or match, so the matching state is empty
    after such a gap.  Ids with more than ``busy_events`` events are cut
    into hourly spans; consecutive spans closer than ``gap_s`` merge into
    one group.  Every other id is one group, so its events are not moved.
    Counting per id is a map-side combined aggregation, and only the busy
    ids' spans (a few rows each) are joined back.
    """
    counts = events.groupBy("or_id").agg(F.count(F.lit(1)).alias("_n"))
    busy = broadcast_if_small(counts.filter(F.col("_n") > busy_events).select("or_id"))
    span = F.floor(F.col("ts") / SPAN_S)
    spans = (
        events.join(busy, "or_id", "left_semi")
        .groupBy("or_id", span.alias("_span"))
        .agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    )
    w = Window.partitionBy("or_id").orderBy("_span")
    starts = spans.withColumn(
        "_new", F.coalesce(F.col("_first") - F.lag("_last").over(w) > gap_s, F.lit(True))
    )
    groups = starts.select(
        "or_id",
        "_span",
        F.sum(F.col("_new").cast("int"))
        .over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("_grp"),
    )
    joined = events.withColumn("_span", span).join(
        broadcast_if_small(groups), ["or_id", "_span"], "left"
    )
    return joined.withColumn("_grp", F.coalesce(F.col("_grp"), F.lit(0))).drop("_span")


def reconcile(
    events: DataFrame,
    pay_wait_s: int = PAY_WAIT_S,
    receipt_wait_s: int = RECEIPT_WAIT_S,
    busy_events: int | None = BUSY_KEY_EVENTS,
    events_bound: int | None = None,
) -> DataFrame:
    """One-to-one matching of pays and receipts per transaction.

    Per ``or_id`` events are taken in order of (ts, pays first, path,
    line_no).  At most one event waits: a pay until ts + ``pay_wait_s``, a
    receipt until ts + ``receipt_wait_s``, inclusive.  An event of the other
    side inside that deadline matches the waiting one; one of the same side
    supersedes it; after the deadline the waiting event is unmatched.

    Only the predecessor can be waiting when an event arrives, so the state
    machine reduces to window functions: an event *links* to its predecessor
    when the sides differ and it falls within the predecessor's deadline.
    Maximal runs of links alternate wait / match, so positions 0-1, 2-3, ...
    of a run are pairs; a run's unpaired last event is superseded when the
    next event is of its side within its deadline, else unmatched.

    A transaction id with more than ``busy_events`` events is first split
    at quiet gaps (see ``_split_busy_keys``) so that it does not sort in a
    single task; ``None`` keeps every id whole.  ``events_bound``, an upper
    bound on the number of events, skips the split when no id can exceed
    ``busy_events``.  Result
    columns: ``side, path, line_no, or_id, ts, status, partner_path,
    partner_line_no, by_path, by_line_no`` plus ``user_id`` and
    ``pay_equipment`` of the event, the matched partner's ``partner_ts`` and
    ``partner_pay_equipment``, and ``is_last``: no later event of the
    transaction in ``events``.
    """
    side_rank = F.when(F.col("side") == "pay", 0).otherwise(1)
    can_be_busy = busy_events is not None and (events_bound is None or events_bound > busy_events)
    if can_be_busy:
        events = _split_busy_keys(events, max(pay_wait_s, receipt_wait_s), busy_events)
    else:
        events = events.withColumn("_grp", F.lit(0))
    w = Window.partitionBy("or_id", "_grp").orderBy(
        F.col("ts"), side_rank, F.col("path"), F.col("line_no")
    )
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def wait_of(side: Column) -> Column:
        return F.when(side == "pay", F.lit(pay_wait_s)).otherwise(F.lit(receipt_wait_s))

    prev_side = F.lag("side").over(w)
    prev_ts = F.lag("ts").over(w)
    e = events.withColumn(
        "_link",
        F.coalesce(
            (F.col("side") != prev_side)
            & (F.col("ts") <= _plus(prev_ts, wait_of(prev_side))),
            F.lit(False),
        ),
    )
    e = e.withColumn("_rn", F.row_number().over(w))
    e = e.withColumn(
        "_pos",
        F.col("_rn") - F.max(F.when(~F.col("_link"), F.col("_rn"))).over(upto),
    )
    nxt_link = F.lead("_link").over(w)
    nxt_side = F.lead("side").over(w)
    nxt_ts = F.lead("ts").over(w)
    nxt_path = F.lead("path").over(w)
    nxt_line = F.lead("line_no").over(w)
    prv_path = F.lag("path").over(w)
    prv_line = F.lag("line_no").over(w)
    even = (F.col("_pos") % 2) == 0
    pairs_next = even & F.coalesce(nxt_link, F.lit(False))
    superseded = (
        even
        & ~F.coalesce(nxt_link, F.lit(False))
        & (nxt_side == F.col("side"))
        & (nxt_ts <= _plus(F.col("ts"), wait_of(F.col("side"))))
    )
    status = (
        F.when(~even, F.lit("matched"))
        .when(pairs_next, F.lit("matched"))
        .when(F.coalesce(superseded, F.lit(False)), F.lit("superseded"))
        .when(F.col("side") == "pay", F.lit("unmatched_pay"))
        .otherwise(F.lit("unmatched_receipt"))
    )
    out = e.select(
        "side",
        "path",
        "line_no",
        "or_id",
        "ts",
        "user_id",
        "pay_equipment",
        status.alias("status"),
        F.when(~even, prv_path).when(pairs_next, nxt_path).alias("partner_path"),
        F.when(~even, prv_line).when(pairs_next, nxt_line).alias("partner_line_no"),
        F.when(~even, F.lag("ts").over(w)).when(pairs_next, nxt_ts).alias("partner_ts"),
        F.when(~even, F.lag("pay_equipment").over(w))
        .when(pairs_next, F.lead("pay_equipment").over(w))
        .alias("partner_pay_equipment"),
        F.when(F.coalesce(superseded, F.lit(False)), nxt_path).alias("by_path"),
        F.when(F.coalesce(superseded, F.lit(False)), nxt_line).alias("by_line_no"),
        nxt_side.isNull().alias("is_last"),
    )
    return out


def matched_pairs(outcomes: DataFrame) -> DataFrame:
    """Matched (pay, receipt) pairs of :func:`reconcile`, each once.

    The window that matched them already carries the partner's time and
    equipment, so a pair is the matched pay's row: no join, no shuffle.
    """
    m = outcomes.filter((F.col("status") == "matched") & (F.col("side") == "pay"))
    return m.select(
        "or_id",
        "user_id",
        F.col("ts").alias("pay_ts"),
        F.col("partner_pay_equipment").alias("pay_equipment"),
        F.col("partner_ts").alias("receipt_ts"),
        F.col("path").alias("pay_path"),
        F.col("line_no").alias("pay_line_no"),
        F.col("partner_path").alias("receipt_path"),
        F.col("partner_line_no").alias("receipt_line_no"),
    )


def outcome_rows(outcomes: DataFrame) -> DataFrame:
    return outcomes.select(*OUTCOME_COLUMNS)


def daily_summary(outcomes: DataFrame) -> DataFrame:
    """Events per UTC day of ts, side and status."""
    return (
        outcomes.groupBy(day_of_seconds(F.col("ts")).alias("day"), "side", "status")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def by_equipment(outcomes: DataFrame) -> DataFrame:
    """Receipt outcomes per payment equipment with each status's share."""
    r = outcomes.filter(F.col("side") == "receipt")
    counts = r.groupBy("pay_equipment", "status").agg(F.count(F.lit(1)).alias("receipts"))
    total = F.sum("receipts").over(Window.partitionBy("pay_equipment"))
    return counts.select(
        "pay_equipment", "status", "receipts", (F.col("receipts") / total).alias("share")
    )


def delay_distribution(pairs: DataFrame) -> DataFrame:
    """Matched pairs per receipt delay (receipt_ts - pay_ts, seconds)."""
    return pairs.groupBy((F.col("receipt_ts") - F.col("pay_ts")).alias("delay")).agg(
        F.count(F.lit(1)).alias("pairs")
    )


def delay_quantiles(pairs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of the pay: exact pair count and approximate p50/p90/p99 delay.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error 1/accuracy) and merges partial sketches map-side, so it is cheap
    enough to run continuously.
    """
    delay = F.col("receipt_ts") - F.col("pay_ts")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (
        pairs.groupBy(day_of_seconds(F.col("pay_ts")).alias("day"))
        .agg(F.count(F.lit(1)).alias("pairs"), q.alias("q"))
        .select(
            "day",
            "pairs",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


def late_events(
    pay_events: DataFrame,
    receipt_events: DataFrame,
    order_paths: DataFrame,
    receipt_paths: DataFrame,
    disorder_s: int = 1,
) -> DataFrame:
    """Events a file-by-file stream drops as late: ``side, path, line_no, ts, watermark``.

    Trigger ``k`` reads the ``k``-th file of each log in path order
    (``*_paths`` list every file, also those without events).  Before
    trigger ``k`` an input's watermark is the greatest ts of its events in
    earlier triggers minus ``disorder_s``; the query's watermark is the
    smaller of the two, and undefined (nothing is late) while an input has
    had no events.  An event at or below the
    watermark of its trigger is late.  Only per-file maxima travel through
    the window; events are matched to their trigger by a join on the path.
    """
    from pyspark.sql.window import Window as W

    def ranked(paths: DataFrame, side: str) -> DataFrame:
        return paths.select("path").distinct().select(
            F.lit(side).alias("side"),
            "path",
            (F.dense_rank().over(W.partitionBy(F.lit(side)).orderBy("path")) - 1).alias("k"),
        )

    files = ranked(order_paths, "pay").unionByName(ranked(receipt_paths, "receipt"))
    events = (
        pay_events.select(F.lit("pay").alias("side"), "path", "line_no", "ts")
        .unionByName(receipt_events.select(F.lit("receipt").alias("side"), "path", "line_no", "ts"))
        .join(files, ["side", "path"])
    )
    per_file = events.groupBy("side", "k").agg(F.max("ts").alias("max_ts"))
    ks = files.select("k").distinct()
    grid = ks.select(F.lit("pay").alias("side"), "k").unionByName(
        ks.select(F.lit("receipt").alias("side"), "k")
    )
    before = W.partitionBy("side").orderBy("k").rowsBetween(W.unboundedPreceding, -1)
    prior = grid.join(per_file, ["side", "k"], "left").select(
        "k", F.max("max_ts").over(before).alias("prior_max")
    )
    both = F.count("prior_max") == 2
    wm = prior.groupBy("k").agg(F.when(both, F.min("prior_max") - disorder_s).alias("watermark"))
    return (
        events.join(wm, "k")
        .filter(F.col("ts") <= F.col("watermark"))
        .select("side", "path", "line_no", "ts", F.col("watermark").cast("bigint").alias("watermark"))
    )
