"""Payload parsing against a plain Python reading of the same JSON.

Payloads are made up: field values of mixed JSON types, missing fields,
unknown fields and broken documents.
"""

import json
import random

from pyspark.sql import functions as F

from shopstream.operators.bronze import is_json_object, parse_messages
from shopstream.schemas import PAYLOAD_FIELDS
from tests.messages import messages_df

TEXT = [n for n, t in PAYLOAD_FIELDS if t.simpleString() == "string"]


def reference(raw):
    try:
        obj = json.loads(raw) if raw else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return {n: None for n, _ in PAYLOAD_FIELDS}
    out = {}
    for name in TEXT:
        v = obj.get(name)
        if isinstance(v, bool):
            out[name] = "true" if v else "false"
        else:
            # a number where text is expected becomes its JSON text
            out[name] = v if isinstance(v, str) else (
                json.dumps(v) if type(v) in (int, float) else None)
    q = obj.get("quantity")
    out["quantity"] = q if type(q) is int and -2**31 <= q < 2**31 else None
    for name in ("price", "total_amount"):
        v = obj.get(name)
        out[name] = float(v) if type(v) in (int, float) else None
    return out


def generated(n=400, seed=5):
    rng = random.Random(seed)
    values = ["abc", "Ünï ☕", "", 7, None, 2.5, "12.50", True, 3, -1, 0, 2**40]
    out = []
    for i in range(n):
        obj = {}
        for name, _ in PAYLOAD_FIELDS:
            if rng.random() < 0.8:
                obj[name] = rng.choice(values)
        if rng.random() < 0.2:
            obj["referrer"] = "x"
        text = json.dumps(obj)
        r = rng.random()
        if r < 0.05:
            text = text[: len(text) // 2]
        elif r < 0.08:
            text = json.dumps([obj])
        elif r < 0.1:
            text = rng.choice(["", "null", "42", '"text"'])
        out.append(text)
    return out


def test_parse_matches_reference(spark):
    payloads = generated()
    bronze = parse_messages(messages_df(spark, payloads)).orderBy("offset")
    names = [n for n, _ in PAYLOAD_FIELDS]
    rows = bronze.select("offset", *names).collect()
    for row in rows:
        want = reference(payloads[row["offset"]])
        got = {n: row[n] for n in names}
        assert got == want, (payloads[row["offset"]], got, want)
    assert bronze.where(F.col("event_timestamp").isNotNull()).count() == 0


def test_only_one_whole_object_is_an_event(spark):
    """Made-up payloads at the edges of what counts as one JSON object."""
    good = ['\t\n {"event_id": "a"} ', '{"event_id": "b", "event_id": "a"}', '{}']
    bad = ['{"event_id": "a"} trailing', '{"event_id": "a"}] junk', '{"event_id": "a"},{}] junk', '{"event_id": "a"}, {"event_id": "b"}', '[{"event_id": "a"}]', '"a"', "", None, "NaN"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "i int, t string")
    found = {r["i"] for r in df.where(is_json_object(F.col("t"))).collect()}
    assert found == set(range(len(good)))
    numbers = parse_messages(messages_df(spark, ['{"event_id": "a", "price": NaN}', '{"event_id": "a", "price": "Infinity"}']))
    assert [r["price"] for r in numbers.collect()] == [None, None]
