"""Documents drawn by how much they resemble a target collection, without repeats.

Texts become words by a regular expression split of the tokenizers library; the features
are runs of consecutive words, hashed into buckets.  A bucket's gain is the logarithm of
how much likelier it is in the target texts than in all documents.  A document's mean
gain is its weight, and drawing the highest weights after adding Gumbel noise samples
documents in proportion to the exponential of their weights.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from shopstream.llm.storage import stored

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
REMEMBERED = 1 << 18
SCALE = 1000  # gains and noise are whole thousandths


class WordSplitter:
    """Lower-cases A-Z and splits texts into words, remembering blank-separated strings it has seen."""

    def __init__(self, pattern: str = WORD):
        self.split = pre_tokenizers.Split(Regex(pattern), behavior="removed", invert=True).pre_tokenize_str
        self.known: dict[bytes, list[str]] = {}

    def words(self, text: str) -> list[str]:
        """All words; none of them may hold an ASCII blank."""
        strings = text.encode().lower().split()  # of bytes, lower() changes A-Z alone
        new = set(strings).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set(strings)
        if new:
            new = list(new)
            joined = b" ".join(new).decode()
            self.known.update((s, []) for s in new)
            ends = np.cumsum([len(s) + 1 for s in joined.split(" ")])
            found = self.split(joined)
            for (word, _), k in zip(found, np.searchsorted(ends, [start for _, (start, _) in found], "right").tolist()):
                self.known[new[k]].append(word)
        return list(chain.from_iterable(map(self.known.__getitem__, strings)))


def word_runs(words: list[str], longest: int) -> Iterator[str]:
    """All runs of 1 to ``longest`` consecutive words, each joined by one space."""
    yield from words
    if longest > 1:
        line = " ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = [0, *(ends + 1).tolist()]
        for n in range(2, longest + 1):
            yield from (line[s:e] for s, e in zip(starts, ends[n - 1:].tolist()))


class _Buckets(dict):
    """The bucket of each feature, computed when first asked for."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, feature: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[feature] = bucket = zlib.crc32(feature.encode()) % self.buckets
        return bucket


def hashed_features(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """(id, n_words, features) for each row of ``texts`` (id, text); features are bucket numbers of two bytes each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, bucket = WordSplitter(), _Buckets(buckets)
        for batch in batches:
            sizes, features = [], []
            for text in batch["text"]:
                words = splitter.words(text.as_py() or "")
                sizes.append(len(words))
                features.append(np.fromiter(map(bucket.__getitem__, word_runs(words, longest)), np.uint16).tobytes())
            yield pa.record_batch({"id": batch["id"], "n_words": pa.array(sizes, pa.int64()),
                                   "features": pa.array(features, pa.binary())})

    return texts.mapInArrow(read, f"id {texts.schema['id'].dataType.simpleString()}, n_words long, features binary")


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """(bucket, n) over all rows; each task sends one row for each bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch["features"]:
                total += np.bincount(np.frombuffer(row.as_py(), np.uint16), minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(found, pa.int64()), "n": pa.array(total[found])})

    return features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(all_counts: DataFrame, target_counts: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """(bucket, gain) for every bucket, in whole thousandths rounded down, each count smoothed by one."""
    sums = (all_counts.select("bucket", F.col("n").alias("s"), F.lit(0).alias("t"))
            .unionByName(target_counts.select("bucket", F.lit(0).alias("s"), F.col("n").alias("t")))
            .unionByName(all_counts.sparkSession.range(buckets).select(F.col("id").alias("bucket"), F.lit(0).alias("s"), F.lit(0).alias("t")))
            .groupBy("bucket").agg(F.sum("s").cast("double").alias("s"), F.sum("t").cast("double").alias("t")))
    everything = Window.partitionBy()  # one row for each bucket
    ratio = (((F.col("t") + 1) * (F.sum("s").over(everything) + buckets))
             / ((F.col("s") + 1) * (F.sum("t").over(everything) + buckets)))
    return sums.select("bucket", F.floor(SCALE * F.log(ratio)).alias("gain"))


def _mean_gain(gains: np.ndarray):
    @F.arrow_udf("struct<n_features: long, weight: long>")
    def mean(features: pa.Array) -> pa.Array:
        own = [np.frombuffer(f.as_py(), np.uint16) for f in features]
        sizes = [len(f) for f in own]
        weights = [int(gains[f].sum()) // len(f) if len(f) else 0 for f in own]
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())], ["n_features", "weight"])

    return mean.asNondeterministic()


def ranked_highest(scored: DataFrame, percent: int) -> DataFrame:
    """``scored`` (id, score, eligible) with ``rank`` for the highest ``percent`` of its eligible rows, else null.

    Scores are whole numbers within some 100,000, so counting rows by score gives each
    score its first rank; only rows of one score are sorted together.
    """
    by_score = scored.where("eligible").groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1))
    wanted = F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100)
    first = (by_score.select("score", F.coalesce(before, F.lit(0)).alias("before"), wanted.alias("wanted"))
             .where("before < wanted").withColumn("eligible", F.lit(True)))
    within = F.row_number().over(Window.partitionBy("score", "eligible").orderBy("id"))
    rank = F.col("before") + F.when(F.col("before").isNotNull(), within)
    return (scored.join(first, ["score", "eligible"], "left")
            .withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= F.col("wanted"), F.col("rank")))
            .drop("before", "wanted", "eligible"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, least_words: int = 20,
             seed: int = 2024, buckets: int = BUCKETS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_features, weight, score, rank) for every row of ``docs``; the ranked ones are drawn.

    ``target`` needs only the text column.  Of the documents with ``least_words`` or more,
    ``percent`` in a hundred are drawn, the highest score first and, of equal scores, the
    smallest id.  The noise in a score depends on ``seed`` and the id alone, so a
    repeated run draws the same documents, and rows that repeat have equal scores.  Null
    and empty texts have no features and weight 0.  Rows without an id have no score and
    are never drawn.  An empty table gives an empty result; other columns are not read.
    """
    if not 1 <= buckets <= 1 << 16:
        raise ValueError("buckets must be between 1 and 65536")
    own = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    features = stored(hashed_features(own, longest, buckets), "text-features")
    wanted = hashed_features(target.select(F.lit(0).alias("id"), F.col(text_column).alias("text")), longest, buckets)
    gains = np.zeros(buckets, np.int64)
    for row in bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets), buckets).collect():
        gains[row["bucket"]] = row["gain"]
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-SCALE * F.log(-F.log((drawn.cast("double") + 0.5) / float(1 << 32))))
    scored = (features.withColumn("own", _mean_gain(gains)("features"))
              .select("id", "own.*", (F.col("own.weight") + noise).alias("score"),
                      (F.col("id").isNotNull() & (F.col("n_words") >= least_words)).alias("eligible")))
    ranked = ranked_highest(stored(scored, "text-scores"), percent)
    return ranked.select(F.col("id").alias(id_column), "n_features", "weight", "score", "rank")
