import hashlib
import os
from collections import Counter, defaultdict
from itertools import product

import pytest
import sentencepiece
from tokenizers import Tokenizer

from shopstream.llm import token_alignment
from tests.llm import rows

ODD = ["<|endoftext|> is <s> text", " leading", "trailing ", "two  blanks", "a \n b\n\n c\t d", "▁ real mark", "日本語 و العربية 🙂‍↔️ ﬁ",
       "\x00\x01 \x1c x", "   ", " ", "\n", "it's we'll", "½ ² ①", "é a ́b", "<0x41> A", "\xa0x \xa0 y", "==== ---- ====" * 30]


@pytest.fixture(scope="module")
def models():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/{token_alignment.FIRST_FILE}")
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{token_alignment.SECOND_FILE}")


def plain_alignment(texts, models):
    """{id: result} from whole texts and a dictionary of all linked pairs."""
    first, second = models
    characters = token_alignment.byte_characters()
    spelled = {i: bytes(characters[c] for c in t) for t, i in first.get_vocab(with_added_tokens=False).items() if i != 50256}

    def piece(i):
        text = second.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if second.is_byte(i) else text.replace("▁", " ").encode()

    groups = {}
    for doc, text in texts.items():
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        raw = b" " + (text or "").encode()
        if not text or b"".join(spelled[i] for i in a) != raw or b"".join(map(piece, b)) != raw:
            groups[doc] = []
            continue
        ends = []
        for ids, size in ((a, spelled.get), (b, piece)):
            total, own = 0, {}
            for k, i in enumerate(ids):
                total += len(size(i))
                own[total] = k + 1
            ends.append(own)
        found, last = [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            at = ends[0][end], ends[1][end]
            found.append((a[last[0]:at[0]], b[last[1]:at[1]]))
            last = at
        groups[doc] = found
    links = {d: Counter(p for x, y in g for p in product(x, y)) for d, g in groups.items()}
    count = Counter(p for own in links.values() for p in own)
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    text_of = lambda g: ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
    return {d: (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), links[d].total(),
                sum(n for p, n in links[d].items() if count[p] == best[p[0]]), sum(n * count[p] for p, n in links[d].items()),
                hashlib.sha256(text_of(g).encode()).hexdigest() if g else "") for d, g in groups.items()}


def aligned(docs):
    return {i: tuple(r)[1:] for i, r in rows.collected(token_alignment.align_tokens(docs)).items()}


def test_odd_texts_match_a_plain_alignment(spark, models):
    texts = rows.odd_texts() + ODD
    got, expected = aligned(rows.documents(spark, texts)), plain_alignment(dict(enumerate(texts)), models)
    for i, text in enumerate(texts):
        assert got[i] == expected[i], (text or "")[:80]


def test_table_matches_a_plain_alignment(spark, sf001, models):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert aligned(docs) == plain_alignment({r["doc_id"]: r["text"] for r in docs.collect()}, models)


def test_odd_rows(spark):
    docs = rows.documents(spark, rows.odd_texts()[:20])
    once, twice = aligned(docs), token_alignment.align_tokens(rows.awkward(docs)).collect()
    assert len(twice) == 2 * len(once) + 1
    assert all(tuple(r)[1:5] == once[r["doc_id"]][:4] for r in twice if r["doc_id"] is not None)
    assert token_alignment.align_tokens(docs.limit(0)).collect() == []
