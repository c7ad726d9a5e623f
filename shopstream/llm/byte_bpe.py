"""Byte-level BPE encoding and decoding through a sentencepiece model built from a rank file.

The model is written straight from the vocabulary: every token's bytes become
printable characters, one for each byte, its score is its negative rank, and the
normalisation is the identity.  sentencepiece then merges the pair of least rank
first, which is what byte-level BPE asks for.  Texts are cut by a split pattern and
each match is encoded on its own.  Decoding looks up each id's bytes.
"""

from __future__ import annotations

import base64
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# A character for each byte.  None of them is a blank or has a meaning to sentencepiece.
BYTE_CHARACTERS = "".join(chr(0x4E00 + b) for b in range(256))
REMEMBERED = 1 << 18
DECODED_IDS = 1 << 18


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank on each line), by rank.

    ``path`` names the file, or by default one in the folder ``TOKENIZER_DIR``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    tokens = [ranks.get(rank, b"") for rank in range(max(ranks) + 1)]
    missing = 256 - len({t for t in tokens if len(t) == 1})
    if missing or b"" in tokens:
        raise ValueError("the vocabulary must have all single bytes and no gaps in its ranks")
    return tokens


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the tokens' ranks."""
    model = model_format.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=token.decode("latin-1").translate(BYTE_CHARACTERS), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=model_format.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model_format.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(tokens)
    model.normalizer_spec.name = "identity"
    for setting in ("add_dummy_prefix", "remove_extra_whitespaces", "escape_whitespaces"):
        setattr(model.normalizer_spec, setting, False)
    return model.SerializeToString()


class Encoder:
    """Encodes texts by a serialised model, remembering matches it has seen."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self.split = regex.compile(pattern).findall
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.known: dict[str, bytes] = {}  # ids as the bytes of 32-bit numbers
        ids = range(self.processor.get_piece_size() - 1)
        self.whole = {self.processor.id_to_piece(i): array("i", [i]).tobytes() for i in ids}

    def encode(self, text: str) -> bytes:
        words = self.split(text)
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set(words)
        if new:
            new = list(new)
            pieces = "\n".join(new).encode().decode("latin-1").translate(BYTE_CHARACTERS).split(BYTE_CHARACTERS[10])
            if len(pieces) > len(new):  # some hold line ends themselves
                pieces = [w.encode().decode("latin-1").translate(BYTE_CHARACTERS) for w in new]
            ids = self.processor.encode(pieces, num_threads=1)
            # a match that is a token itself has that one id, whatever merges lead to it
            whole = map(self.whole.get, pieces)
            self.known.update((w, t or array("i", i).tobytes()) for w, t, i in zip(new, whole, ids))
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=2)
def _encoder(model: bytes, pattern: str) -> Encoder:
    return Encoder(model, pattern)


def encoder(tokens: list[bytes], pattern: str = SPLIT_PATTERN):
    """A column function from text to token ids; a null text has none."""
    model = serialise_model(tokens)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encode_text = _encoder(model, pattern).encode
        ids, edges = bytearray(), [0]
        for text in texts:  # one by one, so that a batch stands in memory only once
            ids += encode_text(text.as_py() or "")
            edges.append(len(ids) // 4)
        return pa.ListArray.from_arrays(np.array(edges, np.int32), np.frombuffer(ids, np.int32))

    return encode.asNondeterministic()


def decoder(tokens: list[bytes]):
    """A column function from token ids to the bytes they stand for."""
    joined = np.frombuffer(b"".join(tokens), np.uint8)
    sizes = np.array([len(t) for t in tokens])
    starts = np.cumsum(sizes) - sizes

    def text_bytes(ids: np.ndarray) -> bytes:
        parts = []
        for k in range(0, len(ids), DECODED_IDS):
            own = ids[k:k + DECODED_IDS]
            size = sizes[own]
            parts.append(joined[np.repeat(starts[own] - (np.cumsum(size) - size), size) + np.arange(size.sum())].tobytes())
        return b"".join(parts)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([text_bytes(i.values.to_numpy()) if i.is_valid else b"" for i in ids], pa.binary())

    return decode.asNondeterministic()


def ids_text(ids: Column) -> Column:
    """Decimal ids joined by commas."""
    return F.array_join(ids.cast("array<string>"), ",")


def encode_texts(docs: DataFrame, vocabulary: str | None = None, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(id, ids) for every row of ``docs``; ``ids`` is empty for null and empty texts.

    Special tokens' strings are ordinary text.  Repeated rows and missing ids stay
    as they are, an empty table gives an empty result, and other columns are not read.
    """
    encode = encoder(read_vocabulary(vocabulary))
    return docs.select(F.col(id_column), encode(F.col(text_column)).alias("ids"))


def decode_ids(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``encoded`` with the bytes of its ``ids`` in a further column ``decoded``."""
    return encoded.withColumn("decoded", decoder(read_vocabulary(vocabulary))("ids"))
