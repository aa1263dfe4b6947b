
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopwire.operators import payments as ops
from shopwire.plans import payments as plans
from shopwire.plans import payments_sql

from .helpers import rows
from .duck import query

LINE_SCHEMA = "path string, line_no bigint, line string"


def lines(spark, texts, path="f.csv"):
    return spark.createDataFrame([(path, i + 1, t) for i, t in enumerate(texts)], LINE_SCHEMA)


def test_order_line_parsing(spark):
    # Made-up order lines covering each way a line can fail.
    texts = [
        "34729,pay,sd76f87d6,1558430844",
        "34729,create,,1558430842",
        "1,create,,",
        "",
        "userId,action,orId,timestamp",
        "1,pay,x,1558430844\r",
        "1,pay,x,1558430844.0",
        "u1,pay,x,1558430844",
        "1, pay,x,5",
        "1,PAY,x,5,extra",
        "-3,pay,,+7",
        "1,pay,x,99999999999999999999",
    ]
    got = {r.line_no: r for r in ops.parse_order_lines(lines(spark, texts)).collect()}
    assert got[1].reject_reason is None and got[1].ts == 1558430844 and got[1].or_id == "sd76f87d6"
    assert got[2].or_id == "" and got[2].action == "create"
    assert got[3].reject_reason == "too_few_fields"
    assert got[4].reject_reason == "too_few_fields"
    assert [got[i].reject_reason for i in (5, 6, 7, 8)] == ["bad_number"] * 4
    assert got[9].action == " pay" and got[10].action == "PAY"
    assert got[11].user_id == -3 and got[11].ts == 7 and got[11].or_id == ""
    assert got[12].reject_reason == "bad_number"
    assert got[5].user_id is None and got[5].action is None


def test_receipt_line_parsing(spark):
    texts = ["ewr342as4,wechat,1558430845", "a,b", "a,b,1,v2", ",alipay,5", "a,b,1.5"]
    got = {r.line_no: r for r in ops.parse_receipt_lines(lines(spark, texts)).collect()}
    assert got[1].ts == 1558430845 and got[1].pay_equipment == "wechat"
    assert got[2].reject_reason == "too_few_fields"
    assert got[3].reject_reason is None and got[3].ts == 1
    assert got[4].or_id == "" and got[4].reject_reason is None
    assert got[5].reject_reason == "bad_number"


def test_pay_filter_is_exact(spark):
    texts = ["1,pay,a,1", "1,PAY,a,1", "1, pay,a,1", "1,create,,1", "1,pay,a,2"]
    got = ops.pays(ops.parse_order_lines(lines(spark, texts)))
    assert sorted(r.line_no for r in got.collect()) == [1, 5]


def events(spark, spec):
    """``spec``: (key, side, ts) triples; each becomes a pay or receipt line."""
    pays, receipts = [], []
    for i, (key, side, ts) in enumerate(spec):
        if side == "P":
            pays.append(("p.csv", i + 1, 7, key, ts))
        else:
            receipts.append(("r.csv", i + 1, key, "wechat", ts))
    p = spark.createDataFrame(pays, "path string, line_no bigint, user_id bigint, or_id string, ts bigint")
    r = spark.createDataFrame(
        receipts, "path string, line_no bigint, or_id string, pay_equipment string, ts bigint"
    )
    return p, r


# Matching cases: P100 is a pay at second 100, R97 a receipt at second 97.
CASES = [
    ("lower", [("R", 97), ("P", 100)]),
    ("upper", [("P", 100), ("R", 105)]),
    ("early", [("R", 96), ("P", 100)]),
    ("slow", [("P", 100), ("R", 106)]),
    ("tie", [("P", 100), ("R", 100)]),
    ("two_receipts", [("P", 100), ("R", 101), ("R", 102)]),
    ("two_pays", [("P", 100), ("P", 102), ("R", 103)]),
    ("stale_timer", [("P", 100), ("R", 101), ("P", 104), ("R", 108)]),
]


def _case_events(spark):
    spec = [(k, s, t) for k, evs in CASES for s, t in evs]
    return events(spark, spec), spec


def test_interval_join_cases(spark):
    (p, r), _ = _case_events(spark)
    got = {}
    for row in ops.interval_join(p, r).collect():
        got[row.or_id] = got.get(row.or_id, 0) + 1
    assert got == {"lower": 1, "upper": 1, "tie": 1, "two_receipts": 2, "two_pays": 2, "stale_timer": 3}


def test_reconcile_cases(spark):
    (p, r), spec = _case_events(spark)
    out = ops.reconcile(ops.payment_events(p, r)).collect()
    status = {(o.or_id, o.side, o.ts): o.status for o in out}
    assert status[("lower", "pay", 100)] == "matched"
    assert status[("early", "pay", 100)] == "unmatched_pay"
    assert status[("early", "receipt", 96)] == "unmatched_receipt"
    assert status[("slow", "receipt", 106)] == "unmatched_receipt"
    assert status[("tie", "receipt", 100)] == "matched"
    assert status[("two_receipts", "receipt", 102)] == "unmatched_receipt"
    assert status[("two_pays", "pay", 100)] == "superseded"
    assert status[("two_pays", "pay", 102)] == "matched"
    assert [status[("stale_timer", s, t)] for s, t in [("pay", 100), ("receipt", 101), ("pay", 104), ("receipt", 108)]] == ["matched"] * 4
    by = {(o.or_id, o.ts): (o.by_path, o.by_line_no) for o in out if o.status == "superseded"}
    assert by[("two_pays", 100)][0] == "p.csv"


def sequential_model(spec, pay_wait=5, receipt_wait=3):
    """Straightforward replay of the one-to-one matching rules, event by event."""
    by_key = {}
    for i, (key, side, ts) in enumerate(spec):
        path = "p.csv" if side == "P" else "r.csv"
        by_key.setdefault(key, []).append((ts, 0 if side == "P" else 1, path, i + 1))
    out = {}
    for key, evs in by_key.items():
        evs.sort()
        waiting = None
        for e in evs:
            if waiting is not None and waiting[0] + (pay_wait if waiting[1] == 0 else receipt_wait) < e[0]:
                out[(waiting[2], waiting[3])] = "unmatched_" + ("pay" if waiting[1] == 0 else "receipt")
                waiting = None
            if waiting is None:
                waiting = e
            elif waiting[1] != e[1]:
                out[(waiting[2], waiting[3])] = "matched"
                out[(e[2], e[3])] = "matched"
                waiting = None
            else:
                out[(waiting[2], waiting[3])] = "superseded"
                waiting = e
        if waiting is not None:
            out[(waiting[2], waiting[3])] = "unmatched_" + ("pay" if waiting[1] == 0 else "receipt")
    return out


event_lists = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", ""]), st.sampled_from(["P", "R"]), st.integers(0, 30) | st.integers(3590, 3620) | st.integers(7190, 7210)),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(event_lists)
def test_reconcile_equals_sequential_model(spark, spec):
    p, r = events(spark, spec)
    got = {(o.path, o.line_no): o.status for o in ops.reconcile(ops.payment_events(p, r)).collect()}
    assert got == sequential_model(spec)


@settings(max_examples=10, deadline=None)
@given(event_lists)
def test_interval_join_equals_brute_force(spark, spec):
    p, r = events(spark, spec)
    expect = set()
    for i, (k1, s1, t1) in enumerate(spec):
        for j, (k2, s2, t2) in enumerate(spec):
            if s1 == "P" and s2 == "R" and k1 == k2 and t1 - 3 <= t2 <= t1 + 5:
                expect.add((i + 1, j + 1))
    got = {(x.pay_line_no, x.receipt_line_no) for x in ops.interval_join(p, r).collect()}
    assert got == expect


def test_matched_pairs_once(spark):
    (p, r), _ = _case_events(spark)
    pairs = ops.matched_pairs(ops.reconcile(ops.payment_events(p, r))).collect()
    keys = [(x.pay_line_no, x.receipt_line_no) for x in pairs]
    assert len(keys) == len(set(keys)) == 7


@pytest.mark.parametrize(
    "name, sql",
    [
        ("order_log_scan", payments_sql.ORDER_LOG_SCAN_SQL),
        ("receipt_log_scan", payments_sql.RECEIPT_LOG_SCAN_SQL),
        ("payment_log_rejects", payments_sql.PAYMENT_LOG_REJECTS_SQL),
        ("pay_filter", payments_sql.PAY_FILTER_SQL),
        ("pay_interval_join", payments_sql.PAY_INTERVAL_JOIN_SQL),
        ("payment_outer_interval_join", payments_sql.PAYMENT_OUTER_INTERVAL_JOIN_SQL),
    ],
)
def test_queries_match_duckdb_sql(spark, sf001, name, sql):
    assert rows(getattr(plans, name)(spark, sf001)) == query(sf001, sql)


def test_reconcile_on_tables_equals_sequential_model(spark, sf001):
    p, r = plans._events(spark, sf001)
    spec, ids = [], []
    for x in p.collect():
        spec.append((x.or_id, "P", x.ts)); ids.append((x.path, x.line_no))
    for x in r.collect():
        spec.append((x.or_id, "R", x.ts)); ids.append((x.path, x.line_no))
    # Replay with the real line identities: order (ts, side, path, line_no).
    by_key = {}
    for (key, side, ts), (path, line) in zip(spec, ids):
        by_key.setdefault(key, []).append((ts, 0 if side == "P" else 1, path, line))
    model = {}
    for evs in by_key.values():
        evs.sort()
        waiting = None
        for e in evs:
            if waiting is not None and waiting[0] + (5 if waiting[1] == 0 else 3) < e[0]:
                model[(waiting[2], waiting[3])] = "unmatched"
                waiting = None
            if waiting is None:
                waiting = e
            elif waiting[1] != e[1]:
                model[(waiting[2], waiting[3])] = model[(e[2], e[3])] = "matched"
                waiting = None
            else:
                model[(waiting[2], waiting[3])] = "superseded"
                waiting = e
        if waiting is not None:
            model[(waiting[2], waiting[3])] = "unmatched"
    got = {
        (o.path, o.line_no): o.status.split("_")[0]
        for o in plans.reconcile_outcomes(spark, sf001).collect()
    }
    assert got == model


def test_late_events_follow_trigger_watermarks(spark, sf001):
    p, r = plans._events(spark, sf001)
    files = {}
    for side, df, log in (("pay", p, "order_log"), ("receipt", r, "receipt_log")):
        paths = sorted({x.path for x in spark.read.parquet(f"{sf001}/{log}.parquet").select("path").collect()})
        files[side] = {path: k for k, path in enumerate(paths)}
    evs = [("pay", x.path, x.line_no, x.ts) for x in p.collect()] + [
        ("receipt", x.path, x.line_no, x.ts) for x in r.collect()
    ]
    n = max(len(files["pay"]), len(files["receipt"]))
    maxes = {"pay": None, "receipt": None}
    expect = set()
    for k in range(n):
        wm = None
        if maxes["pay"] is not None and maxes["receipt"] is not None:
            wm = min(maxes.values()) - 1
        batch = [e for e in evs if files[e[0]].get(e[1]) == k]
        for e in batch:
            if wm is not None and e[3] <= wm:
                expect.add((e[0], e[1], e[2], e[3], wm))
        for e in batch:
            maxes[e[0]] = e[3] if maxes[e[0]] is None else max(maxes[e[0]], e[3])
    got = set(map(tuple, plans.late_payment_events(spark, sf001).collect()))
    assert got == expect


def test_delay_reports(spark, sf001):
    dist = plans.receipt_delay_distribution(spark, sf001).collect()
    assert all(-3 <= d.delay <= 5 for d in dist)
    assert sum(d.pairs for d in dist) == plans.pay_matched(spark, sf001).count()
    q = plans.receipt_delay_quantiles_approx(spark, sf001).collect()
    assert sum(x.pairs for x in q) == plans.pay_interval_join(spark, sf001).count()
    assert all(x.p50 <= x.p90 <= x.p99 for x in q)


def test_summary_laws(spark, sf001):
    s = plans.reconcile_daily_summary(spark, sf001).collect()
    matched = {side: sum(x.events for x in s if x.side == side and x.status == "matched") for side in ("pay", "receipt")}
    assert matched["pay"] == matched["receipt"]
    eq = plans.reconcile_by_equipment(spark, sf001).collect()
    per = {}
    for x in eq:
        per[x.pay_equipment] = per.get(x.pay_equipment, 0) + x.share
    assert all(abs(v - 1) < 1e-9 for v in per.values())




def test_strict_parsing_fails_on_bad_lines(spark):
    good = ops.parse_order_lines(lines(spark, ["1,pay,a,1"]), strict=True)
    assert good.count() == 1
    with pytest.raises(Exception):
        ops.parse_order_lines(lines(spark, ["1,pay,a,1", "oops"]), strict=True).collect()


@settings(max_examples=8, deadline=None)
@given(event_lists)
def test_busy_key_split_changes_nothing(spark, spec):
    p, r = events(spark, spec)
    e = ops.payment_events(p, r)
    whole = {(o.path, o.line_no): o.status for o in ops.reconcile(e, busy_events=None).collect()}
    split = {(o.path, o.line_no): o.status for o in ops.reconcile(e, busy_events=0).collect()}
    assert split == whole == sequential_model(spec)


def test_extreme_times_do_not_fail(spark):
    # Made-up lines at the edges of the 64-bit range.
    texts = ["1,pay,a,9223372036854775807", "1,pay,b,-9223372036854775808", "1,pay,a,9223372036854775806"]
    receipts = lines(spark, ["a,wechat,9223372036854775807", "b,alipay,-9223372036854775808"], "r.csv")
    p = ops.pays(ops.parse_order_lines(lines(spark, texts)))
    r = ops.accepted_receipts(ops.parse_receipt_lines(receipts))
    assert ops.interval_join(p, r).count() >= 1
    out = ops.reconcile(ops.payment_events(p, r)).collect()
    assert len(out) == 5
    assert ops.daily_summary(ops.reconcile(ops.payment_events(p, r))).count() >= 1


def test_console_report_prints_every_record(spark, sf001, capsys):
    report = plans.reconcile_console_report(spark, sf001)
    printed = capsys.readouterr().out.splitlines()
    outcomes = plans.reconcile_outcomes(spark, sf001)
    count = lambda status: outcomes.filter(F.col("status") == status).count()
    labels = {"matched": count("matched") // 2, "unmatched pays": count("unmatched_pay"), "unmatched receipts": count("unmatched_receipt")}
    assert {k: sum(line.startswith(k + ": ") for line in printed) for k in labels} == labels
    assert {r["label"]: r["count"] for r in report.groupBy("label").count().collect()} == {k: n for k, n in labels.items() if n}
    pairs = report.filter("label = 'matched'").drop("label")
    assert rows(pairs) == rows(plans.pay_matched(spark, sf001))
    for r in report.collect():
        assert any(all(str(v) in line for v in r if v is not None and v != r["label"]) for line in printed)
