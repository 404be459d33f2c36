"""As-of, interval and sliding-window questions against brute force on invented rows."""

import datetime as dt
import random
from collections import Counter

import pytest

from fleetscope.operators import timeline
from fleetscope.schemas import TABLES

START = dt.datetime(2026, 12, 1)
MINUTE = dt.timedelta(minutes=1)


def moment(draw, days=4):
    return START + dt.timedelta(minutes=draw.randrange(days * 1440), microseconds=draw.choice([0, 0, 1, 999_999]))


def test_errors_know_their_servers_last_restart(spark):
    draw = random.Random(1)
    log = [(draw.choice("ab"), 0, k, moment(draw), "spid1", f"Error: {k}, Severity: {draw.choice([16, 17, 20])}, State: 1.")
           for k in range(200)]
    restarts = [(draw.choice("ab"), moment(draw), None, None, 18) for _ in range(15)]
    log += [("a", 1, 1, restarts[0][1], "x", "Error: 1, Severity: 17, State: 1."), ("c", 0, 1, START, "x", "Error: 1, Severity: 25, State: 1.")]
    found = timeline.error_after_restart(spark.createDataFrame(log + log[:9], TABLES["error_log"]),
                                         spark.createDataFrame(restarts + restarts[:3], TABLES["trace_events"]))
    want = []
    for server, archive, line, at, _, text in log:
        error, severity = text.split(", ")[0][7:], text.split(", ")[1][10:]
        if int(severity) >= 17:
            last = max((r[1] for r in restarts if r[0] == server and r[1] <= at), default=None)
            want.append((server, archive, line, at, error, severity, last, last and (at - last) // dt.timedelta(seconds=1)))
    assert Counter(map(tuple, found.collect())) == Counter(want)


def test_growths_count_the_reports_around_them(spark):
    draw = random.Random(2)
    slow = "SQL Server has encountered {} occurrence(s) of I/O Requests taking longer than 15 seconds"
    log = [(draw.choice("ab"), 0, k, moment(draw), "spid1", slow.format(k) if k % 5 else "i/o requests taking longer than 15 seconds")
           for k in range(150)]
    growths = []
    for k in range(60):
        start = moment(draw)
        end = draw.choice([None, start - MINUTE, start, start + 20 * MINUTE, start + 3000 * MINUTE, dt.datetime(9000, 1, 1)])
        growths.append((draw.choice("ab"), start, end, draw.choice(["d", None]), draw.choice([92, 93, 94])))
    edge = log[0]
    growths.append((edge[0], edge[3] + 10 * MINUTE, None, "edge", 92))
    growths.append((edge[0], edge[3] - 10 * MINUTE, None, "edge", 93))
    found = timeline.growth_during_slow_io(spark.createDataFrame(growths + growths[:9], TABLES["trace_events"]),
                                           spark.createDataFrame(log + log[:9], TABLES["error_log"]))
    want = []
    for server, start, end, name, kind in growths:
        last = end if end and end >= start else start
        near = [k for s, _, k, at, *_ in log if s == server and start - 10 * MINUTE <= at <= last + 10 * MINUTE]
        if near and kind != 94:
            want.append((server, start, end, name, kind, len(near), sum(k for k in near if k % 5)))
    assert Counter(map(tuple, found.collect())) == Counter(want)


def bursts(fails, span, least):
    """Qualifying periods begin at a failure; merge those that share one."""
    found = []
    for server in {f[0] for f in fails}:
        own = sorted((f for f in fails if f[0] == server), key=lambda f: f[1])
        groups = []
        for _, start, *_ in own:
            inside = {k for k, f in enumerate(own) if start <= f[1] <= start + span}
            if len({own[k][2] for k in inside} - {None}) >= least:
                groups = [g for g in groups if not g & inside] + [set().union(inside, *(g for g in groups if g & inside))]
        for g in groups:
            rows = [own[k] for k in g]
            found.append((server, min(r[1] for r in rows), max(r[1] for r in rows), len(rows),
                          len({r[2] for r in rows} - {None}), len({r[3] for r in rows} - {None})))
    return Counter(found)


@pytest.mark.parametrize("seed", [3, 4])
def test_bursts_join_periods_that_share_a_failure(spark, seed):
    draw = random.Random(seed)
    fails, log = [], []
    for k in range(250):
        at = START + dt.timedelta(minutes=draw.randrange(1500)) + draw.choice([dt.timedelta(), dt.timedelta(microseconds=1)])
        user, client = draw.choice(["u1", "u2", "u3", "u4 ", None]), draw.choice(["10.0.0.1", "10.0.0.2", None])
        server = draw.choice(["a", "b"])
        text = "Login failed for user " + (f"'{user}'. Reason: x." if user else "?") + (f" [CLIENT: {client}]" if client else "")
        fails.append((server, at, user, client))
        log.append((server, 0, k, at, "Logon", text))
    found = timeline.login_bursts(spark.createDataFrame(log + log[::7], TABLES["error_log"]))
    want = bursts(fails, 10 * MINUTE, 3)
    assert len(want) > 3 and Counter(map(tuple, found.collect())) == want
