"""Event-time parsing against a plain Python reading of the accepted format."""

import datetime as dt
import random
import re

from shopstream.functions import event_time

ACCEPTED = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?")


def reference(text):
    m = ACCEPTED.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        value = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s),
                            int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None
    if off and off != "Z":
        sign = 1 if off[0] == "+" else -1
        hours, minutes = int(off[1:3]), int(off[4:6])
        if hours > 18 or minutes > 59:
            return None
        value -= sign * dt.timedelta(hours=hours, minutes=minutes)
    return value


def generated(n=600, seed=17):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        y = rng.choice([2024, 2025, 1999])
        mo, d = rng.randint(1, 13), rng.choice([1, 9, 28, 29, 30, 31, 32])
        h, mi, s = rng.choice([0, 9, 23, 24]), rng.choice([0, 30, 59, 60]), rng.choice([0, 5, 59])
        text = f"{y:04d}-{mo:02d}-{d:02d}{rng.choice('T T ')}{h:02d}:{mi:02d}:{s:02d}"
        if rng.random() < 0.6:
            text += "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 7)))
        text += rng.choice(["", "", "Z", "+00:00", "+02:00", "-05:30", "+14:00", "+0200", "z"])
        if rng.random() < 0.05:
            text = rng.choice([" ", "x"]) + text
        out.append(text)
    return out + ["", "not-a-time", "1738559034", "03/02/2025 10:34:41", "2025-02-10"]


def test_event_time_matches_reference(spark):
    texts = generated()
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", event_time("s").alias("t")).collect()}
    mismatches = [(t, got[t], reference(t)) for t in texts if got[t] != reference(t)]
    assert not mismatches, mismatches[:5]
