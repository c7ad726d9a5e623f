import hashlib
import math
import re
import zlib
from collections import Counter

from shopstream.llm import target_sampling
from tests.llm import rows


def plain_draw(docs, target, percent=10, longest=1, least_words=20):
    """{id: (features, weight, score, rank)} in plain Python."""

    def features(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]

    own = {i: features(t) for i, t in docs.items()}
    s, t = Counter(b for _, f in own.values() for b in f), Counter(b for text in target for b in features(text)[1])
    all_s, all_t = s.total() + 10000, t.total() + 10000
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in s}
    result = {}
    for i, (_, f) in own.items():
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        result[i] = len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
    able = sorted((i for i, (n, _) in own.items() if n >= least_words), key=lambda i: (-result[i][2], i))
    rank = {i: k + 1 for k, i in enumerate(able[:len(able) * percent // 100])}
    return {i: (*r, rank.get(i)) for i, r in result.items()}


def drawn(docs, target, **options):
    return {i: tuple(r)[1:] for i, r in rows.collected(target_sampling.resample(docs, target, **options)).items()}


def test_odd_texts_match_a_plain_draw(spark):
    texts = rows.odd_texts() + ["ÀÉ A-B_c 12x\x00y \x1c <é>", "É" * 30, "Word " * 25]
    target = [rows.prose(3, 50), None, "", "word é"]
    table = spark.createDataFrame([(t,) for t in target], "text string")
    for options in ({"percent": 40}, {"percent": 100, "longest": 3, "least_words": 2}):
        assert drawn(rows.documents(spark, texts), table, **options) == plain_draw(dict(enumerate(texts)), target, **options)


def test_table_matches_a_plain_draw(spark, sf001):
    docs, target = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "benchmark"))
    got = drawn(docs, target)
    assert got == plain_draw({r["doc_id"]: r["text"] for r in docs.collect()}, [r["text"] for r in target.collect()])
    assert sum(r[3] is not None for r in got.values()) > 20


def test_target_like_documents_are_drawn_more_often(spark):
    like, unlike = ["apple pear plum cherry " * 6] * 100, ["stone sand gravel rock " * 6] * 100
    target = spark.createDataFrame([("apple cherry plum pear",)] * 50, "text string")
    got = drawn(rows.documents(spark, like + unlike), target, percent=20)
    assert sum(i < 100 for i, r in got.items() if r[3]) >= 30


def test_odd_rows(spark):
    docs = rows.documents(spark)
    result = target_sampling.resample(rows.awkward(docs), docs, percent=100, least_words=1).collect()
    assert len(result) == 2 * docs.count() + 1
    ranks = [r["rank"] for r in result if r["rank"]]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))
    [unnamed] = [r for r in result if r["doc_id"] is None]
    assert unnamed["score"] is None and unnamed["rank"] is None
    assert target_sampling.resample(docs.limit(0), docs).collect() == []
    assert target_sampling.resample(docs, docs.limit(0)).count() == docs.count()
