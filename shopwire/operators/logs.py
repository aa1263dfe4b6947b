"""Client log cleaning: decode, new-visitor repair and the start/page/display split.

A log message is one JSON record with ``common`` (device ``mid``, ``is_new``
flag, ...), ``ts`` in epoch milliseconds, and either a ``start`` object or a
``page`` object with optional ``displays``.  Messages are identified by
``(partition, offset)`` and ordered by arrival ``(timestamp, partition,
offset)``.  Unknown fields pass through to the cleaned records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.text import day_of_millis, fail_on

START_TOPIC = "dwd_start_log"
PAGE_TOPIC = "dwd_page_log"
DISPLAY_TOPIC = "dwd_display_log"

DECODED_COLUMNS = [
    "partition",
    "offset",
    "mid",
    "is_new",
    "ts",
    "kind",
    "page_id",
    "n_displays",
    "reject_reason",
]

ARRIVAL = ["timestamp", "partition", "offset"]


def decode(messages: DataFrame, keep_record: bool = False, strict: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Decode log messages into key fields and one reject reason.

    Returns ``partition, offset, timestamp, mid, is_new, ts, kind, page_id,
    n_displays, reject_reason`` and, with ``keep_record``, the parsed record
    ``_v`` (VARIANT) and the raw ``value``.  Reasons, first that applies:
    ``malformed_json`` (not one JSON object), ``no_common`` (common missing or
    not an object), ``no_mid`` (mid missing or null), ``no_ts`` (a new-visitor
    claim without an integer ts), ``no_page`` (a page record with displays but
    no page object).  Rejected rows keep only partition, offset and timestamp.
    With ``strict`` a rejected message fails the query instead.  ``extra`` names
    further columns of ``messages`` to carry along.
    """
    parsed = J.with_parsed(messages.select("partition", "offset", "timestamp", "value", *extra))
    v = F.col("_v")
    fields = J.materialize(
        parsed,
        _common_ok=J.is_object(J.field(v, "$.common")),
        _mid=J.text(v, "$.common.mid"),
        _is_new=J.text(v, "$.common.is_new"),
        _ts=J.integer(v, "$.ts"),
        _kind=F.when(J.is_object(J.field(v, "$.start")), F.lit("start")).otherwise(F.lit("page")),
        _page_ok=J.is_object(J.field(v, "$.page")),
        _page_id=J.text(v, "$.page.page_id"),
        _n_displays=F.coalesce(F.array_size(J.as_array(v, "$.displays")), F.lit(0)),
    )
    reason = (
        F.when(F.col("_v").isNull(), F.lit("malformed_json"))
        .when(~F.col("_common_ok"), F.lit("no_common"))
        .when(F.col("_mid").isNull(), F.lit("no_mid"))
        .when((F.col("_is_new") == "1") & F.col("_ts").isNull(), F.lit("no_ts"))
        .when(
            (F.col("_kind") == "page") & (F.col("_n_displays") > 0) & ~F.col("_page_ok"),
            F.lit("no_page"),
        )
    )
    with_reason = fields.withColumn(
        "reject_reason", fail_on(reason, "log message") if strict else reason
    )
    ok = F.col("reject_reason").isNull()

    def keep(name: str, src: str) -> Column:
        return F.when(ok, F.col(src)).alias(name)

    cols = [
        "partition",
        "offset",
        "timestamp",
        keep("mid", "_mid"),
        keep("is_new", "_is_new"),
        keep("ts", "_ts"),
        keep("kind", "_kind"),
        keep("page_id", "_page_id"),
        keep("n_displays", "_n_displays").cast("int").alias("n_displays"),
        "reject_reason",
        *extra,
    ]
    if keep_record:
        cols += [F.when(ok, F.col("_v")).alias("_v"), "value"]
    return with_reason.select(*cols)


def rejects(decoded: DataFrame) -> DataFrame:
    """Quarantine rows: ``partition, offset, timestamp, reason, value`` (raw text)."""
    return decoded.filter(F.col("reject_reason").isNotNull()).select(
        "partition", "offset", "timestamp", F.col("reject_reason").alias("reason"), "value"
    )


def first_claim_days(accepted: DataFrame) -> DataFrame:
    """Per device, the day of its first new-visitor claim in arrival order.

    A plain aggregation: Spark combines partial results map-side, so a device
    that sends a large share of all messages costs one row per map task in
    the shuffle.
    """
    claims = accepted.filter(F.col("is_new") == "1")
    return claims.groupBy("mid").agg(
        F.min_by(F.col("day"), F.struct(*[F.col(c) for c in ARRIVAL])).alias("first_day")
    )


def repair_new_visitor(decoded: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Accepted rows with ``day`` (date of ts in ``timezone``), ``is_new_in`` and
    the repaired ``is_new_out``.

    A claim (is_new ``"1"``) keeps ``"1"`` only on the day of the device's
    first claim in arrival order, even when it arrives later; a claim on any
    other day, earlier ones included, becomes ``"0"``.  Other rows keep their
    flag and never fix a day.  The join back to the per-device day is planned
    by Spark: broadcast when the device table proves small at run time,
    otherwise a shuffle join whose skewed partitions adaptive execution splits.
    """
    accepted = decoded.filter(F.col("reject_reason").isNull()).withColumn(
        "day", day_of_millis(F.col("ts"), timezone)
    )
    first = first_claim_days(accepted)
    joined = accepted.join(first, "mid", "left")
    out = F.when(
        F.col("is_new") == "1",
        F.when(F.col("day") == F.col("first_day"), F.lit("1")).otherwise(F.lit("0")),
    ).otherwise(F.col("is_new"))
    return joined.withColumn("is_new_in", F.col("is_new")).withColumn("is_new_out", out).drop(
        "first_day"
    )


def repaired_rows(repaired: DataFrame) -> DataFrame:
    return repaired.select("partition", "offset", "mid", "is_new_in", "is_new_out", "day")


def start_rows(repaired: DataFrame) -> DataFrame:
    v = F.col("_v")
    return repaired.filter(F.col("kind") == "start").select(
        "partition",
        "offset",
        "mid",
        F.col("is_new_out").alias("is_new"),
        "ts",
        J.text(v, "$.start.entry").alias("entry"),
        J.integer(v, "$.start.loading_time").alias("loading_time"),
    )


def page_rows(repaired: DataFrame) -> DataFrame:
    v = F.col("_v")
    return repaired.filter(F.col("kind") == "page").select(
        "partition",
        "offset",
        "mid",
        F.col("is_new_out").alias("is_new"),
        "ts",
        "page_id",
        J.text(v, "$.page.last_page_id").alias("last_page_id"),
        J.integer(v, "$.page.during_time").alias("during_time"),
        "n_displays",
    )


def _display_elements(repaired: DataFrame) -> DataFrame:
    pages = repaired.filter(
        (F.col("kind") == "page") & J.is_object(J.field(F.col("_v"), "$.page"))
    )
    return pages.select(
        "partition",
        "offset",
        "page_id",
        F.posexplode(J.as_array(F.col("_v"), "$.displays")).alias("pos", "_e"),
    )


def display_rows(repaired: DataFrame) -> DataFrame:
    """One row per display element of a page record, tagged with the page's page_id."""
    e = F.col("_e")
    return _display_elements(repaired).select(
        "partition",
        "offset",
        F.col("pos").cast("int").alias("pos"),
        "page_id",
        J.text(e, "$.display_type").alias("display_type"),
        J.text(e, "$.item").alias("item"),
        J.text(e, "$.item_type").alias("item_type"),
        J.integer(e, "$.order").alias("display_order"),
        J.integer(e, "$.pos_id").alias("pos_id"),
    )


def _flag_variant(flag: Column) -> Column:
    """The flag as a JSON string VARIANT; the usual ``"1"``/``"0"`` are constants."""
    return (
        F.when(flag == "1", F.parse_json(F.lit('"1"')))
        .when(flag == "0", F.parse_json(F.lit('"0"')))
        .otherwise(J.string_variant(flag))
    )


def _record_json(v: Column, is_new: Column) -> Column:
    """The whole record with ``common.is_new`` set to ``is_new`` (a VARIANT), as JSON text."""
    common = J.put(J.as_map(v, "$.common"), "is_new", is_new)
    return F.to_json(J.put(J.as_map(v), "common", F.to_variant_object(common)))


def _display_json(e: Column, page_id: Column, page_v: Column) -> Column:
    """A display element with ``page_id`` set to the page's (dropped when the page has none)."""
    m = F.map_filter(J.as_map(e), lambda k, x: k != F.lit("page_id"))
    with_page = F.map_concat(m, F.create_map(F.lit("page_id"), page_v))
    return F.to_json(F.when(page_id.isNull(), m).otherwise(with_page))


def topic_records(repaired: DataFrame) -> DataFrame:
    """Cleaned log messages ``topic, partition, offset, pos, value`` in one pass.

    Each accepted record becomes its start or page message plus, for a page
    with a page object, one display message per element: an array of
    messages per record, exploded, so the source is scanned once for all
    three topics.
    """
    v = F.col("_v")
    repaired = J.materialize(
        repaired,
        _flag_v=_flag_variant(F.col("is_new_out")),
        _page_v=J.string_variant(F.col("page_id")),
        _as_sent=J.is_string(J.field(v, "$.common.is_new"))
        & (F.col("is_new_out") == F.col("is_new_in")),
    )
    # A record whose flag is unchanged and was sent as text is written as
    # received; only repaired records are serialised again.
    head_value = F.when(F.col("_as_sent"), F.col("value")).otherwise(
        _record_json(v, F.col("_flag_v"))
    )
    head = F.struct(
        F.when(F.col("kind") == "start", F.lit(START_TOPIC)).otherwise(F.lit(PAGE_TOPIC)).alias("topic"),
        F.lit(None).cast("int").alias("pos"),
        head_value.alias("value"),
    )
    has_displays = (F.col("kind") == "page") & J.is_object(J.field(v, "$.page"))
    elements = F.coalesce(J.as_array(v, "$.displays"), F.array().cast("array<variant>"))
    displays = F.transform(
        F.when(has_displays, elements).otherwise(F.array().cast("array<variant>")),
        lambda e, i: F.struct(
            F.lit(DISPLAY_TOPIC).alias("topic"),
            i.cast("int").alias("pos"),
            _display_json(e, F.col("page_id"), F.col("_page_v")).alias("value"),
        ),
    )
    msgs = F.concat(F.array(head), displays)
    return repaired.select("partition", "offset", F.explode(msgs).alias("m")).select(
        F.col("m.topic").alias("topic"),
        "partition",
        "offset",
        F.col("m.pos").alias("pos"),
        F.col("m.value").alias("value"),
    )
