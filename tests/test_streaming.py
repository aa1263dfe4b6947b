"""Streams against their batch forms on small hand-made files, with a stop
and restart between two halves of the input."""

import os
import random
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from shopwire.operators import payments as ops
from shopwire.session import settings
from shopwire.streaming import payments as SP

from .helpers import rows

# Made-up hour files of both logs.  Trigger k reads file k of each log.
# Pays and receipts of one transaction straddle hours; a few lines arrive
# after the watermark has passed them and must be dropped as late.
ORDER_FILES = [
    ["1,pay,a,100", "1,create,,101", "2,pay,b,110"],
    ["1,pay,c,200", "3,pay,late1,95", "4,pay,d,205", "bad line"],
    ["5,pay,e,300", "5,pay,e,302", "6,pay,late2,198"],
    ["7,pay,f,400", "8,pay,h,450"],
]
RECEIPT_FILES = [
    ["a,wechat,103", "x,alipay,104"],
    ["b,wechat,112", "c,alipay,199", "late1,wechat,96"],
    ["d,wechat,207", "e,alipay,303", "c,unionpay,90"],
    ["f,wechat,404", "f,wechat,405"],
    ["g,alipay,500"],
]


@pytest.fixture
def default_state_store(spark):
    """The session has Spark's default state store; streams bring the one that they need."""
    store = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    with settings(spark, {"spark.sql.streaming.stateStore.providerClass": store}):
        yield


def _write(root, log, files, first, last):
    paths = []
    for k in range(first, last):
        p = os.path.join(root, log, f"dt=2024-05-06/hr={k:02d}/part-000.csv")
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "w") as fh:
            fh.write("\n".join(files[k]) + "\n")
        paths.append(p)
    base = time.time() - 1000 + 10 * first
    for i, p in enumerate(paths):
        os.utime(p, (base + i, base + i))


def _batch_inputs(spark):
    def frame(log, files):
        data = [
            (f"{log}/dt=2024-05-06/hr={k:02d}/part-000.csv", i + 1, line)
            for k, lines in enumerate(files)
            for i, line in enumerate(lines)
        ]
        return spark.createDataFrame(data, "path string, line_no bigint, line string")

    orders, receipts = frame("order_log", ORDER_FILES), frame("receipt_log", RECEIPT_FILES)
    p = ops.pays(ops.parse_order_lines(orders))
    r = ops.accepted_receipts(ops.parse_receipt_lines(receipts))
    late = ops.late_events(p, r, orders, receipts)
    return p, r, late


def test_late_events_batch(spark):
    _, _, late = _batch_inputs(spark)
    got = sorted((x.side, x.path.split("/")[2], x.ts, x.watermark) for x in late.collect())
    # Before trigger 1 the watermark is min(110, 104) - 1 = 103; before
    # trigger 2 it is min(205, 199) - 1 = 198.
    assert got == [
        ("pay", "hr=01", 95, 103),
        ("pay", "hr=02", 198, 198),
        ("receipt", "hr=01", 96, 103),
        ("receipt", "hr=02", 90, 198),
    ]


def _on_time(spark):
    p, r, late = _batch_inputs(spark)
    dropped = {s: late.filter(F.col("side") == s).select("path", "line_no") for s in ("pay", "receipt")}
    return [df.join(dropped[s], ["path", "line_no"], "left_anti") for s, df in (("pay", p), ("receipt", r))]


def test_decisions_equal_batch_wherever_events_are_parted(spark):
    rng = random.Random(7)
    events = [(rng.choice(["pay", "receipt"]), "f", i, rng.randrange(60)) for i in range(40)]
    table = spark.createDataFrame([(*e[:3], "a", e[3], None, None) for e in events], "side string, path string, line_no bigint, or_id string, ts bigint, user_id bigint, pay_equipment string")
    want = {(r["side"], r["line_no"]): (r["status"], r["partner_line_no"]) for r in ops.reconcile(table).collect()}
    for watermark in range(-1, 70):
        done, rest = SP.settled(events, watermark)
        assert all(e[3] > watermark - SP.QUIET_S for e in rest if not done) or rest == sorted(rest, key=lambda e: e[3])
        got = {(e[0], e[2]): (status, other and other[2]) for part in (done, rest) for e, status, other in SP.decide(part)}
        assert got == want
    assert done and not rest
