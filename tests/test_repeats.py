"""Repeated calls equal a plain count of message patterns."""

import random
from collections import defaultdict

from meldkamer.operators.repeats import repeat_calls
from tests.pages import incidents_frame, ts


def test_equals_plain_count(spark):
    rng = random.Random(2)
    words = ["Brand", "BRAND", "brand", "É", "é", "e", "P1", "rit", "12-34", "Oost,", "%_\\"]
    rows = []
    for i in range(400):
        message = "".join(rng.choice(words) + rng.choice([" ", "  ", " ", "\n", "\t"]) for _ in range(rng.randrange(4)))
        rows.append({"timestamp": ts(f"2025-03-{1 + i % 20:02d} 10:00:00"), "service_type": rng.choice("AB"), "region": rng.choice(["", "x"]), "message": message})
    expected = defaultdict(list)
    for r in rows:
        pattern = " ".join(w.lower() for w in r["message"].split() if not set(w) & set("0123456789"))
        expected[r["region"], r["service_type"], pattern].append(r["timestamp"])
    expected = {
        (*k, len(t), len({x.date() for x in t}), min(t), max(t)) for k, t in expected.items() if k[2] and len(t) > 1
    }
    assert {tuple(r) for r in repeat_calls(incidents_frame(spark, rows)).collect()} == expected
