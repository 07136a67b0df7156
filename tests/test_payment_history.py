"""Status histories, overlaps, alerts and sessions against plain versions, also for resumed streams."""

import json
import re
import tempfile
from collections import defaultdict
from datetime import datetime, timedelta

from cartwise.functions.intervals import LEVELS, blocks_over, blocks_within
from cartwise.operators import payment_history
from cartwise.plans import payments, streams
from cartwise.sources.json_lines import PAYMENT_SCHEMA
from cartwise.sources.tables import read_table
from cartwise.streaming import jobs
from pyspark.sql import functions as F
from tests.helpers import normalize
from tests.test_streaming import _feed, _stage

TIME = re.compile(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")
KINDS = {"string": str, "bigint": int, "double": (int, float), "boolean": bool}


def record(line):
    """The fields of a line that is one record, else None."""
    try:
        found = json.loads(line, parse_constant=lambda x: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return None
    if not isinstance(found, dict):
        return None
    for f in PAYMENT_SCHEMA.fields:
        value, kind = found.get(f.name), f.dataType.simpleString()
        if value is not None and not (isinstance(value, KINDS[kind]) and (kind == "boolean" or not isinstance(value, bool))):
            return None
        if kind == "bigint" and value is not None and not -(2**63) <= value < 2**63:
            return None
    return {f.name: found.get(f.name) for f in PAYMENT_SCHEMA.fields}


def plain_periods(rows):
    """order, period, status, from, to, user for every run of equal status."""
    first = {}
    for line_id, line in sorted(rows):
        first.setdefault(line, line_id)
    orders = defaultdict(list)
    for line, line_id in first.items():
        r = record(line)
        if r and r["orderId"] is not None and r["status"] is not None and TIME.fullmatch(r["updateTime"] or ""):
            orders[r["orderId"]].append((datetime.fromisoformat(r["updateTime"]), line_id, r["status"], r["userId"]))
    out, latest = [], max(t for records in orders.values() for t, *_ in records)
    for order, records in orders.items():
        records.sort()
        starts = [r for k, r in enumerate(records) if k == 0 or records[k - 1][2] != r[2]]
        ends = [r[0] for r in starts[1:]] + [None]
        out += [(order, k + 1, s[2], s[0], e, s[3]) for k, (s, e) in enumerate(zip(starts, ends))]
    return out, latest


def lines_of(spark, folder):
    return [tuple(r) for r in read_table(spark, folder, "payment_json").select("line_id", "line").collect()]


def test_periods_overlaps_and_alerts(spark, data_root):
    folder = f"{data_root}/odd"
    periods, latest = plain_periods(lines_of(spark, folder))
    got = payments.payment_status_history(spark, folder).collect()
    assert normalize(got) == normalize(p[:5] for p in periods)

    unpaid = [(u, a, b or datetime.max, o) for o, _, s, a, b, u in periods if s == 0 and u is not None and a != b]
    want = []
    for i, (u, a, b, o) in enumerate(unpaid):
        for v, c, d, p in unpaid[:i]:
            if u == v and o != p and max(a, c) < min(b, d):
                end = min(b, d)
                want.append((u, min(o, p), max(o, p), max(a, c), None if end == datetime.max else end))
    assert want and normalize(payments.payment_unpaid_overlaps(spark, folder).collect()) == normalize(want)

    alerts = [(o, a, u) for o, _, s, a, b, u in periods if s == 0 and (b or latest) - a > timedelta(hours=72)]
    scratch, chunks = _stage(spark, "payment_json", folder)
    args = (f"{scratch}/source", f"{scratch}/ck", f"{scratch}/out")
    _feed(spark, chunks, args[0], 2)
    jobs.stream_stalled_payments(spark, *args)
    _feed(spark, chunks, args[0], 4)
    assert alerts and normalize(jobs.stream_stalled_payments(spark, *args).collect()) == normalize(alerts)


def test_lines_are_parsed_once_and_odd_ones_left_out(spark):
    def line(order, status, time):
        return json.dumps({"orderId": order, "userId": 7, "status": status, "updateTime": time})

    # Made-up exports: one line comes twice, and some are cut off, empty or lack what a record needs.
    unpaid, paid = line(1, 0, "2024-01-01 08:00:00"), line(1, 1, "2024-01-02 08:00:00")
    odd = [None, "", unpaid[:20], line("1", 5, "2024-01-03 08:00:00"), line(None, 5, "2024-01-03 08:00:00"), line(1, None, "2024-01-03 08:00:00"), line(1, 5, "2024-02-30 08:00:00")]
    lines = spark.createDataFrame(list(enumerate([unpaid, paid, unpaid, *odd])), "line_id long, line string")

    def parsers(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")

    history = payment_history.payment_status_history(lines)
    assert parsers(payment_history.parsed_lines(lines)) == 1 and parsers(history) == 0
    first, second = datetime(2024, 1, 1, 8), datetime(2024, 1, 2, 8)
    assert sorted(map(tuple, history.collect())) == [(1, 1, 0, first, second), (1, 2, 1, second, None)]


def test_alerts_parse_a_line_once_in_each_batch(spark, monkeypatch):
    plans = []

    def judged(records):
        plans.append(records._jdf.queryExecution().optimizedPlan().toString())
        return payment_history.stalled_payments(records)

    monkeypatch.setattr(jobs, "stalled_payments", judged)
    # Made-up exports: the first comes again, one is cut off, and the latest belongs to an order that was paid.
    unpaid = '{"orderId": 1, "status": 0, "updateTime": "2024-01-01 08:00:00"}'
    paid = '{"orderId": 2, "userId": 7, "status": 1, "updateTime": "2024-01-04 08:00:01"}'
    folder = tempfile.mkdtemp(prefix="cartwise-alerts-")
    lines = spark.createDataFrame(list(enumerate([unpaid, paid, unpaid, None, "", paid[:30]])), "line_id long, line string")
    lines.coalesce(1).write.parquet(f"{folder}/payment_json.parquet")
    alerts = streams.stream_stalled_payments(spark, folder).collect()
    assert [tuple(r) for r in alerts] == [(1, datetime(2024, 1, 1, 8), None)]
    assert plans and {plan.count("parseJson") for plan in plans} == {1}


def test_ranges_and_days_share_one_block(spark):
    ranges = [(0, 0), (0, None), (5, 5), (5, 17), (8, 15), (7, 1 << 20), (736_000, None), (3, 2)]
    days = [0, 4, 5, 8, 15, 16, 17, 18, 1 << 20, 736_000, (1 << LEVELS) - 1]
    left = spark.createDataFrame(ranges, "a long, b long").select("a", "b", F.explode(blocks_within(F.col("a"), F.coalesce("b", F.lit((1 << LEVELS) - 1)))).alias("k"))
    right = spark.createDataFrame([(d,) for d in days], "d long").select("d", F.explode(blocks_over(F.col("d"))).alias("k"))
    got = sorted((r.a, r.b or -1, r.d) for r in left.join(right, "k").collect())
    assert got == sorted((a, b or -1, d) for a, b in ranges for d in days if a <= d and (b is None or d <= b))


def test_json_stream_writes_each_line_once(spark, data_root):
    folder = f"{data_root}/odd"
    scratch, chunks = _stage(spark, "payment_json", folder)
    source, args = f"{scratch}/source", (f"{scratch}/ck", f"{scratch}/out", f"{scratch}/bad")
    _feed(spark, chunks, source, 1)
    jobs.stream_payments_json_load(spark, source, *args)
    _feed(spark, chunks, source, 3)
    # A made-up stop between the two writes of a batch: the target for refused lines is a file at first.
    with open(f"{scratch}/blocked", "w") as f:
        f.write("x")
    try:
        jobs.stream_payments_json_load(spark, source, args[0], args[1], f"{scratch}/blocked")
        raise AssertionError("the second write should fail")
    except AssertionError:
        raise
    except Exception:
        pass
    _feed(spark, chunks, source, 4)
    loaded, refused = jobs.stream_payments_json_load(spark, source, *args)
    want = {i: record(line) for i, line in lines_of(spark, folder)}
    got = {r.line_id: r.asDict() for r in loaded.collect()}
    bad = {r.line_id: r.line for r in refused.collect()}
    assert loaded.count() == len(got) and refused.count() == len(bad)
    assert set(bad) == {i for i, r in want.items() if r is None}
    assert {i: {k: r[k] for k in PAYMENT_SCHEMA.names} for i, r in got.items()} == {i: r for i, r in want.items() if r is not None}
    assert bad == {i: line for i, line in lines_of(spark, folder) if i in bad}


def plain_sessions(rows, gap=timedelta(minutes=30)):
    users = defaultdict(list)
    for ts, user, kind in rows:
        if ts is not None and user is not None:
            users[user].append((ts, kind == "purchase"))
    out = []
    for user, events in users.items():
        events.sort()
        start = 0
        for k in range(1, len(events) + 1):
            if k == len(events) or events[k][0] - events[k - 1][0] > gap:
                part = events[start:k]
                out.append((user, part[0][0], part[-1][0], len(part), sum(p for _, p in part)))
                start = k
    return out


def test_sessions_of_a_resumed_stream(spark, data_root):
    folder = f"{data_root}/odd"
    scratch, chunks = _stage(spark, "events", folder)
    args = (f"{scratch}/source", f"{scratch}/ck", f"{scratch}/out")
    _feed(spark, list(reversed(chunks)), args[0], 2)
    jobs.stream_user_sessions(spark, *args)
    _feed(spark, chunks, args[0], 4)
    got = jobs.stream_user_sessions(spark, *args).select("user_id", "session_start", "session_end", "events", "purchases")
    rows = read_table(spark, folder, "events").select("ts", "user_id", "event_type").collect()
    assert normalize(got.collect()) == normalize(plain_sessions(rows))


def test_a_pause_of_just_the_gap_stays_in_the_session(spark):
    folder = tempfile.mkdtemp(prefix="cartwise-events-")
    start = datetime(2024, 1, 1)
    rows = [(start, 1, "view"), (start + timedelta(minutes=30), 1, "purchase"), (start + timedelta(minutes=60, microseconds=1), 1, "view")]
    spark.createDataFrame(rows, "ts timestamp_ntz, user_id long, event_type string").coalesce(1).write.parquet(f"{folder}/events.parquet")
    got = streams.stream_user_sessions(spark, folder).select("user_id", "session_start", "session_end", "events", "purchases")
    assert normalize(got.collect()) == normalize(plain_sessions(rows))


def test_deposits_and_payments_of_a_resumed_stream(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scratch, chunks = _stage(spark, "payments", folder)
    source = f"{scratch}/source"
    deposits = {"source": folder, "file_glob": "deposit_orders.parquet"}
    args = (deposits, {"source": source}, f"{scratch}/ck", f"{scratch}/out")
    _feed(spark, chunks, source, 2)
    jobs.stream_deposit_payments(spark, *args)
    _feed(spark, chunks, source, 4)
    got = {(r.deposit_id, r.orderId) for r in jobs.stream_deposit_payments(spark, *args).collect()}
    made = read_table(spark, folder, "deposit_orders").select("deposit_id", "user_id", "create_time").collect()
    pairs, in_time, newest = set(), set(), datetime.min
    for p in read_table(spark, folder, "payments").select("orderId", "userId", "createTime").collect():
        try:
            at = datetime.fromisoformat(p.createTime) if TIME.fullmatch(p.createTime or "") else None
        except ValueError:
            at = None
        if at is None:
            continue
        found = {(d.deposit_id, p.orderId) for d in made if d.user_id == p.userId and d.create_time <= at <= d.create_time + timedelta(hours=720)}
        pairs |= found
        in_time |= found if newest - at <= timedelta(days=30) else set()
        newest = max(newest, at)
    assert len(in_time) > 20 and in_time <= got <= pairs
