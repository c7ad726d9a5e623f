import hashlib

import pytest
import tiktoken

from shopstream.llm import byte_bpe
from tests.llm import rows


@pytest.fixture(scope="module")
def plain():
    ranks = {t: i for i, t in enumerate(byte_bpe.read_vocabulary())}
    return tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


ODD = ["<|endoftext|> is text", "'s 're   \n\n x", "日本語 و العربية 🙂‍↔️", "\x00\x01￾", "▁ <unk> <s>", "1234567 ½ ²", "   ", "a" * 5000, "don't stop"]


def test_ids_equal_another_library_and_decode_to_the_text(spark, plain):
    texts = rows.odd_texts() + ODD
    found = rows.collected(byte_bpe.decode_ids(byte_bpe.encode_texts(rows.documents(spark, texts))))
    for i, text in enumerate(texts):
        assert found[i]["ids"] == plain.encode_ordinary(text or "")
        assert bytes(found[i]["decoded"]) == (text or "").encode()


def test_table(spark, sf001, plain):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = rows.collected(byte_bpe.encode_texts(docs))
    for row in docs.collect():
        assert found[row["doc_id"]]["ids"] == plain.encode_ordinary(row["text"] or "")


def test_odd_rows(spark):
    docs = rows.documents(spark)
    assert byte_bpe.encode_texts(rows.awkward(docs)).count() == 2 * docs.count() + 1
    assert byte_bpe.encode_texts(docs.limit(0)).collect() == []


def test_ids_text(spark):
    df = spark.createDataFrame([([1, 20, 3],), ([],)], "ids array<int>")
    assert [r[0] for r in df.select(byte_bpe.ids_text(df["ids"])).collect()] == ["1,20,3", ""]
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0c442")
