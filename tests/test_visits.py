"""Visits on small made-up events: breaks, slices of a busy visitor, copies, ties and odd times."""

from __future__ import annotations

import datetime as dt
import random

from sparkfold.plans import visits

EVENTS = "event_uuid string, event_time string, url string, user_id string"


def _rows(frame):
    return sorted(tuple(r) for r in frame.select("user_id", "session_start", "session_end", "clicks", "urls", "entry_url", "exit_url").collect())


def test_breaks_ties_and_odd_times(spark):
    rows = [
        ("1", "2024-03-04 23:40:00", "b", "u1"),
        ("1", "2024-03-04 23:40:00", "b", "u1"),  # a redelivered copy
        ("2", "2024-03-04 23:40:00", "a", "u1"),
        ("3", "2024-03-04 24:10:00", "c", "u1"),  # thirty minutes later, on the next day
        ("4", "2024-03-05 00:40:01", "c", "u1"),  # a second too late
        ("5", "2024-02-30 10:00:00", "x", "u1"),
        ("6", "n/a", "x", "u1"),
        ("7", "2024-03-04 10:00:00", "x", None),
        ("8", "2024-03-04 10:00:00", None, "U1"),
    ]
    day = dt.datetime(2024, 3, 5)
    assert _rows(visits.sessions_of(spark.createDataFrame(rows, EVENTS))) == [
        ("U1", dt.datetime(2024, 3, 4, 10), dt.datetime(2024, 3, 4, 10), 1, 0, None, None),
        ("u1", day - dt.timedelta(minutes=20), day + dt.timedelta(minutes=10), 3, 3, "a", "c"),
        ("u1", day + dt.timedelta(minutes=40, seconds=1), day + dt.timedelta(minutes=40, seconds=1), 1, 1, "c", "c"),
    ]


def test_one_busy_visitor_spans_many_slices(spark):
    draw, start = random.Random(3), dt.datetime(2024, 3, 4)
    times, now = [], start
    for _ in range(3000):
        now += dt.timedelta(seconds=draw.choice([0, 1, 60, 60, 60, 1800, 1801] if draw.random() < 0.02 else [0, 1, 60]))
        times.append(now)
    rows = [(str(i), t.strftime("%Y-%m-%d %H:%M:%S"), f"p{i % 7}", "busy") for i, t in enumerate(times)]
    expected, session = [], [0]
    for i in range(1, len(times) + 1):
        if i == len(times) or (times[i] - times[i - 1]).total_seconds() > 1800:
            first, last = times[session[0]], times[i - 1]
            urls = [f"p{k % 7}" for k in range(session[0], i)]
            edge = [min(u for u, k in zip(urls, range(session[0], i)) if times[k] == t) for t in (first, last)]
            expected.append(("busy", first, last, len(urls), len(set(urls)), *edge))
            session = [i]
    assert len(expected) > 5
    assert _rows(visits.sessions_of(spark.createDataFrame(rows, EVENTS).repartition(5))) == expected


def test_no_events(spark):
    assert _rows(visits.sessions_of(spark.createDataFrame([], EVENTS))) == []
