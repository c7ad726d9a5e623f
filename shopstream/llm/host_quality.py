"""Quality rules on documents, and verdicts on the hosts they come from.

Each text is measured and judged by base rules.  Failures are then counted by host,
and a host's failure rate is shrunk towards the rate of all hosts: the rates follow a
beta distribution whose two parameters are fitted to the hosts themselves, so a host
with few documents needs more evidence than a large one.  A host is rejected if its
failure rate lies above the limit with the asked confidence; then its other documents
go too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.storage import stored
from shopstream.llm.words import FlatWords, as_bytes, mix, pieces, run_hashes

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"
MAX_FAILURE_RATE = 0.5
CONFIDENCE_DEVIATIONS = 3.0

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_lines(text: bytes) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _measures(texts: list[bytes]) -> dict[str, np.ndarray]:
    words = FlatWords(texts)
    sums = lambda values: np.concatenate([[0], np.cumsum(values)])
    characters = sums((words.buffer & 0xC0) != 0x80)
    symbols = sums(np.isin(words.buffer, np.frombuffer(SYMBOLS, np.uint8)))
    per_text = lambda values: np.diff(sums(values)[words.first])
    repeated = np.zeros(len(words) + 1, np.int64)
    runs = run_hashes(words.hashes(), REPEAT_WINDOW)
    inside = np.flatnonzero(words.text[:len(runs)] == words.text[REPEAT_WINDOW - 1:]) if len(runs) else runs.astype(np.int64)
    _, which, times = np.unique(mix(runs[inside] + words.text[inside].astype(np.uint64)), return_inverse=True, return_counts=True)
    again = inside[times[which] > 1]
    repeated[again] += 1
    np.add.at(repeated, again + REPEAT_WINDOW, -1)
    return {"n_words": np.diff(words.first),
            "word_chars": per_text(characters[words.ends] - characters[words.starts]),
            "n_symbols": per_text(symbols[words.ends] - symbols[words.starts]),
            "n_dup_lines": np.array([repeated_lines(t) for t in texts], np.int64),
            "n_repeat_words": per_text(np.cumsum(repeated[:-1]) > 0)}


def measures(text: Column) -> Column:
    """Word, character, symbol and repetition counts of a text column; null counts as empty."""

    @F.arrow_udf("struct<" + ", ".join(f"{m}: long" for m in MEASURES) + ">")
    def measure(texts: pa.Array) -> pa.Array:
        texts = as_bytes(texts)
        parts = [_measures(texts[piece]) for piece in pieces(texts)]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([*(p[m] for p in parts), np.zeros(0, np.int64)])) for m in MEASURES], MEASURES)

    return measure.asNondeterministic()(text.cast("binary"))


def host_verdicts(judged: DataFrame) -> DataFrame:
    """(host, n_docs, n_failed, failure_rate, host_rejected) from documents (host, base_failed).

    The prior's mean is the mean of the hosts' rates and its weight follows from their
    variance beyond what counting alone explains, by the method of moments.
    """
    hosts = judged.groupBy("host").agg(F.count(F.lit(1)).alias("n_docs"), F.count_if("base_failed").alias("n_failed"))
    hosts = stored(hosts, "host-failures")
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, counting = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n_docs"))).first()
    mean = min(max(mean if mean is not None else 0.5, 1e-6), 1 - 1e-6)
    spread = mean * (1 - mean)
    between = max((variance or 0.0) - spread * (counting or 0.0), spread * 1e-4)
    weight = max(spread / between - 1, 0.01)
    failed, docs = F.col("n_failed") + mean * weight, F.col("n_docs") + weight
    shrunk = failed / docs
    deviation = F.sqrt(shrunk * (1 - shrunk) / (docs + 1))
    return hosts.select("host", "n_docs", "n_failed", shrunk.alias("failure_rate"),
                        (shrunk - CONFIDENCE_DEVIATIONS * deviation > MAX_FAILURE_RATE).alias("host_rejected"))


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  host_column: str = "source") -> DataFrame:
    """The measures and verdicts of every row of ``docs``.

    ``base_failed``: fewer than 50 words, or more than half of them in three-word
    windows that the text repeats.  ``kept``: neither that nor a rejected host.  Null
    and empty texts have no words and fail.  Documents without a host are judged as
    documents of one host.  Repeated rows count once each for their host, missing ids
    stay missing, an empty table gives an empty result, and other columns are not read.
    """
    measured = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("host"),
                           measures(F.col(text_column)).alias("m"))
    few = F.col("n_words") < MIN_WORDS
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    judged = stored(measured.select("id", "host", "m.*").withColumn("base_failed", few | repetitive), "judged-documents")
    return judged.join(host_verdicts(judged), "host").select(
        F.col("id").alias(id_column), *MEASURES, "base_failed",
        (~F.col("base_failed") & ~F.col("host_rejected")).alias("kept"),
        F.col("host").alias("host_name"), F.col("failure_rate").alias("host_failure_rate"), "host_rejected")
