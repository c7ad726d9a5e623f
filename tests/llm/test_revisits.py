import random
from datetime import datetime, timedelta

from shopstream.llm import revisits

SCHEMA = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, digest string, at string"
START = datetime(2025, 2, 3)


def captures(spark, rows):
    return spark.createDataFrame([(i, u, None if h is None else START + timedelta(hours=h), s, e, d, "x") for i, u, h, s, e, d in rows], SCHEMA)


def test_latest_earlier_response_with_equal_validators(spark):
    page = "http://a.example/x"
    rows = [
        (1, page, 0.0, 200, {"ETag": "a", "Date": "d1", "Content-Type": "t"}, "p1"),
        (2, page, 0.5, 200, {"ETag": "b", "X": "1"}, "p2"),
        (3, "https://a.example/x#part", 0.75, 304, {"etag": 'W/b', "Date": "d3", "X": "2"}, None),
        (4, page, 90.0, 304, {"ETag": "a"}, None),
        (5, page, 90.0, 200, None, "p5"),
        (6, page, 91.0, 304, None, "p5"),
        (7, page, 0.0, 304, None, "p1"),
        (8, None, 1.0, 304, None, None),
        (9, page, None, 304, None, None),
        (10, page, 99.0, 404, None, None),
    ]
    found = {r["record_id"]: (r["outcome"], r["response_id"], r["headers"]) for r in revisits.resolve_revisits(captures(spark, rows)).collect()}
    assert found == {
        3: ("resolved", 2, {"etag": "W/b", "date": "d3", "x": "1"}),
        4: ("changed", 2, None),
        6: ("resolved", 5, {}),
        7: ("missing", None, None), 8: ("missing", None, None), 9: ("missing", None, None),
    }


def test_random_captures_match_a_plain_search(spark):
    pick = random.Random(2)
    rows = [(i, f"http://a.example/{pick.choice('aaaabc')}", pick.randint(0, 400) / 4, pick.choice([200, 304]), None, "p") for i in range(600)]
    found = {r["record_id"]: r["response_id"] for r in revisits.resolve_revisits(captures(spark, rows)).collect()}
    for i, url, hour, status, *_ in rows:
        if status == 304:
            earlier = [(h, j) for j, u, h, s, *_ in rows if u == url and s == 200 and h < hour]
            assert found[i] == (max(earlier)[1] if earlier else None)
    assert revisits.resolve_revisits(captures(spark, rows).limit(0)).collect() == []
