import re
from collections import Counter

from pyspark.sql import functions as F

from shopstream.llm import host_quality
from tests.llm import rows


def plain_measures(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    seen, lines = set(), 0
    for line in text.split("\n"):
        if re.search("[^\x20\x09-\x0d]", line):
            lines += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), lines, len(repeated)


def test_measures_match_plain_counts(spark, sf001):
    for docs in (rows.documents(spark), spark.read.parquet(f"{sf001}/documents.parquet")):
        found = rows.collected(host_quality.judge_quality(docs))
        for row in docs.collect():
            got = found[row["doc_id"]]
            expected = plain_measures(row["text"])
            assert tuple(got[m] for m in host_quality.MEASURES) == expected
            assert got["base_failed"] == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])


def test_bad_hosts_take_their_documents_along_but_small_ones_get_the_benefit(spark):
    good, bad = rows.prose(1, 60), "too short"
    hosts = {"fine": (95, 5), "bad": (5, 95), "tiny": (0, 1)} | {f"other{i}": (45 + i % 3, 3 + i % 2) for i in range(20)}
    table = [(host, text) for host, (n, m) in hosts.items() for text in [good] * n + [bad] * m]
    docs = spark.createDataFrame([(i, t, None, h, 0) for i, (h, t) in enumerate(table)], rows.SCHEMA)
    judged = host_quality.judge_quality(docs)
    verdicts = {r["host_name"]: r["host_rejected"] for r in judged.select("host_name", "host_rejected").distinct().collect()}
    assert {h for h, rejected in verdicts.items() if rejected} == {"bad"}
    assert judged.where("host_name = 'bad' and kept").count() == 0
    assert judged.where("host_name != 'bad'").where(F.col("kept") == F.col("base_failed")).count() == 0


def test_odd_rows(spark):
    docs = rows.documents(spark)
    judged = host_quality.judge_quality(rows.awkward(docs).drop("host"))
    assert judged.count() == 2 * docs.count() + 1
    assert host_quality.judge_quality(docs.limit(0)).collect() == []
