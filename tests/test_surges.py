"""Surges equal those found by looking at every hour in plain Python."""

import datetime as dt
import random
from collections import Counter

from meldkamer.operators.surges import surge_episodes
from tests.pages import incidents_frame, ts


def brute_force(rows):
    hour, day = dt.timedelta(hours=1), dt.timedelta(days=1)
    counts = Counter()
    for r in rows:
        at = r["timestamp"].replace(minute=0, second=0)
        counts.update([(r["region"], r["service_type"], at), (None, r["service_type"], at)])
    usual = {}
    for (area, service, at), n in list(counts.items()):
        week = max(sum(counts[area, service, at + sign * k * day] for k in range(1, 8)) for sign in (-1, 1))
        if n >= 5 and 7 * n >= 3 * week:
            usual[area, service, at] = week
    out = set()
    for area, service, at in usual:
        if (area, service, at - hour) not in usual:
            end = at
            while (area, service, end) in usual:
                end += hour
            hours = [at + k * hour for k in range(int((end - at) / hour))]
            out.add((area, service, at, end, sum(counts[area, service, h] for h in hours), sum(usual[area, service, h] for h in hours) / 7))
    return out


def test_equals_every_hour_in_plain_python(spark):
    rng = random.Random(6)
    rows = []
    for _ in range(2500):
        at = ts("2025-03-01 00:00:00") + dt.timedelta(minutes=rng.randrange(25 * 1440))
        rows.append({"timestamp": at, "service_type": rng.choice("AAB"), "region": rng.choice(["", "x"])})
    for _ in range(300):  # a storm that goes on past midnight
        at = ts("2025-03-10 21:00:00") + dt.timedelta(minutes=rng.randrange(400))
        rows.append({"timestamp": at, "service_type": "B", "region": "x"})
    expected = brute_force(rows)
    assert {tuple(r) for r in surge_episodes(incidents_frame(spark, rows)).collect()} == expected
    assert any(start.date() < end.date() for _, _, start, end, *_ in expected)
