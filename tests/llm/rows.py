"""Small tables with odd rows for the corpus operators.  All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LETTERS = "abcdefghijklmnopqrstuvwxyzéü"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(LETTERS, k=pick.randint(1, 9))) for _ in range(words))


def odd_texts() -> list:
    """Texts with copies, near copies, odd blanks, none at all, and one very long text."""
    base = [prose(i, 80) for i in range(12)]
    near = [base[0].replace(" ", "  ", 3), base[1] + " end", base[2][: len(base[2]) // 2] + base[3], "x " + base[4]]
    blanks = [None, "", " \t\r\n\x0b\x0c ", "one", "two words", "a b c \x1c d", "\n".join(["same line"] * 4)]
    repeats = ["la la la " * 40, base[5] + "\n" + base[5], "é" * 500, "ab" * 40_000]
    return base + near + base[:3] + blanks + repeats + [prose(99, 60_000)]


def documents(spark, texts=None):
    """A documents table; some languages, sources and lengths are null."""
    texts = odd_texts() if texts is None else texts
    rows = [(i, t, None if i % 3 == 0 else "en", None if i % 5 == 0 else f"src{i % 2}", None if t is None else len(t))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def awkward(docs):
    """The same rows twice, one row without an id, and extra columns named like results."""
    extra = docs.limit(1).withColumn("doc_id", F.lit(None).cast("long"))
    return docs.union(docs).union(extra).withColumns({c: F.lit("x") for c in (
        "id", "node", "key", "component_id", "fingerprint", "n_words", "runs", "result", "ids", "spans", "score", "host", "slot")})


def collected(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}
