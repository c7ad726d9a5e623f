"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say which documents are toxic, not which words.  So a word is labelled toxic
for training if it, or its beginning, is common among toxic documents and nearly
absent from clean ones.  The chain then learns from these labelled tokens what toxic
words look like and how they follow each other.  For each token of a text,
forward-backward gives the marginal probability of being toxic.  Tokens of at least one
half give the offending offsets; their summed marginals and the highest of all give the
document's score.  The many tiny marginals of a long clean text don't add up to a toxic one.

The model is fitted on the driver on a sample of labelled documents whose size is a
parameter.  It is a few arrays of fixed size, and scoring runs over all texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.storage import stored
from shopstream.llm.words import BYTE_VALUES, FlatWords, as_bytes, pieces, run_hashes

SAMPLE_TOXIC = 1500
SAMPLE_CLEAN = 3000
SAMPLE_CHARACTERS = 20_000  # longer texts are left out of the sample
PREFIX_BYTES = (None, 7, 6, 5, 4)
SLOT_BITS = 18
CHAIN_WORDS = 256  # longer texts are computed in stretches, each knowing what its neighbours say
STEPS = 30
MIN_RATIO = 2.0  # toxic to clean texts with a feature
CHANCE = 0.01  # of one feature looking toxic by accident

LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_CASELESS = BYTE_VALUES.copy()
_CASELESS[65:91] = _CASELESS[97:123]


def token_slots(words: FlatWords) -> np.ndarray:
    """The weight slots of each word: of the whole word and of its beginnings."""
    shift = np.uint64(64 - SLOT_BITS)
    return np.stack([(words.hashes(n, _CASELESS) * np.uint64(2 * k + 3)) >> shift
                     for k, n in enumerate(PREFIX_BYTES)]).astype(np.int64)


@dataclass
class Chains:
    """The tokens of several texts as rows of at most ``CHAIN_WORDS``; a long text has several rows."""

    row: np.ndarray
    column: np.ndarray
    length: np.ndarray
    stretch: np.ndarray  # a row's number within its text

    @classmethod
    def of(cls, words: FlatWords) -> Chains:
        place = np.arange(len(words)) - words.first[words.text]
        row = np.cumsum(place % CHAIN_WORDS == 0) - 1
        return cls(row, place % CHAIN_WORDS, np.bincount(row), place[place % CHAIN_WORDS == 0] // CHAIN_WORDS)


def _carried(chains: Chains, odds: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What reaches each row from the rows before and after it in its text, as (state, row) weights.

    A row acts on what comes in as a matrix of two states, the product of its tokens'
    matrices, so rows are multiplied side by side and then passed on from row to row.
    """
    before, after = np.ones((2, len(chains.length))), np.ones((2, len(chains.length)))
    later = np.flatnonzero(chains.stretch)
    parts = np.union1d(later, later - 1)
    if not len(parts):
        return before, after
    first = chains.stretch[parts] == 0
    product = np.where(first, np.eye(2)[:, :, None], weights[:, :, None])  # (in, out, row)
    for t in range(int(chains.length[parts].max())):
        inside = chains.length[parts] > t
        step = product if t == 0 else np.stack([product[:, 0] * weights[0, b] + product[:, 1] * weights[1, b] for b in (0, 1)], 1)
        step = step * np.stack([np.ones(len(parts)), odds[t, parts]])
        product = np.where(inside, step / step.sum((0, 1)), product)
    at = np.zeros(len(chains.length), np.int64)
    at[parts] = np.arange(len(parts))
    by_stretch = np.split(later[np.argsort(chains.stretch[later], kind="stable")], np.cumsum(np.bincount(chains.stretch[later])[1:])[:-1])
    for rows in by_stretch:
        own = (before[:, None, rows - 1] * product[:, :, at[rows - 1]]).sum(0)
        before[:, rows] = own / own.sum(0)
    for rows in reversed(by_stretch):
        own = (product[:, :, at[rows]] * after[None, :, rows]).sum(1)
        after[:, rows - 1] = own / own.sum(0)
    return before, after


def marginals(chains: Chains, scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's probability of being toxic, and the expected number of each move.

    ``scores`` are the tokens' log odds on their own, ``moves[a, b]`` the log weight of
    state b after state a.
    """
    rows, steps = len(chains.length), int(chains.length.max(initial=0))
    odds = np.ones((steps, rows))
    odds[chains.column, chains.row] = np.exp(np.clip(scores, -30, 30))
    weights = np.exp(moves)
    ahead = np.empty((steps, 2, rows))
    before, last = _carried(chains, odds, weights)
    begins = chains.stretch == 0
    clean, toxic = (np.where(begins, 1, before[0] * weights[0, b] + before[1] * weights[1, b]) for b in (0, 1))
    toxic = toxic * odds[0] if steps else toxic
    for t in range(steps):
        if t:
            clean, toxic = (clean * weights[0, 0] + toxic * weights[1, 0],
                            (clean * weights[0, 1] + toxic * weights[1, 1]) * odds[t])
        total = clean + toxic
        clean, toxic = clean / total, toxic / total
        ahead[t] = clean, toxic
    result, expected = np.empty((steps, rows)), np.zeros((2, 2))
    clean, toxic = last
    for t in range(steps - 1, -1, -1):
        if t < steps - 1:
            inside = chains.length > t + 1
            after = clean, toxic * odds[t + 1]
            pair = ahead[t][:, None] * weights[:, :, None] * np.stack(after)[None]
            expected += (pair * (inside / pair.sum((0, 1)))).sum(2)
            clean, toxic = (np.where(inside, weights[a, 0] * after[0] + weights[a, 1] * after[1], last[a]) for a in (0, 1))
            total = clean + toxic
            clean, toxic = clean / total, toxic / total
        both = ahead[t][1] * toxic
        result[t] = both / (both + ahead[t][0] * clean)
    return result[chains.column, chains.row], expected


@dataclass
class ToxicityModel:
    slots: np.ndarray
    bias: float
    moves: np.ndarray
    document: np.ndarray

    def tokens(self, words: FlatWords) -> np.ndarray:
        """Each word's marginal probability of being toxic."""
        if not len(words):
            return np.zeros(0)
        return marginals(Chains.of(words), self.slots[token_slots(words)].sum(0) + self.bias, self.moves)[0]

    def documents(self, words: FlatWords, toxic: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_summaries(words, toxic) @ self.document, -30, 30)))


def _summaries(words: FlatWords, toxic: np.ndarray) -> np.ndarray:
    texts = len(words.first) - 1
    most, some = np.zeros(texts), np.diff(words.first) > 0
    if len(toxic):
        most[some] = np.maximum.reduceat(toxic, words.first[:-1][some])
    return np.stack([np.ones(texts), most, np.log1p(np.bincount(words.text, toxic * (toxic >= 0.5), texts))], axis=1)


def _unlike(words: FlatWords, hashes: np.ndarray) -> np.ndarray:
    """Which texts share no least shingle with an earlier one; copies would look like common usage."""
    runs = run_hashes(hashes, 3)
    seen: set[int] = set()
    keep = np.zeros(len(words.first) - 1, bool)
    for i, (start, stop) in enumerate(zip(words.first, words.first[1:])):
        own = runs[start:max(start, stop - 2)]
        least = {int((own * np.uint64(k)).min()) for k in (1, 0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)} if len(own) else set()
        keep[i] = not least & seen
        seen |= least
    return keep


def _token_labels(words: FlatWords, slots: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Tokens of toxic texts with a feature that far more toxic than clean texts have, beyond chance."""
    marked, share = np.zeros(len(words), bool), toxic.mean()
    features = sum(len(np.unique(own)) for own in slots)
    for own in slots:
        pairs, times = np.unique(own * len(toxic) + words.text, return_counts=True)
        for least in (1, 2):  # a beginning that clean texts have by accident seldom comes twice there
            slot, text = np.divmod(pairs[times >= least], len(toxic))
            bad = np.bincount(slot, toxic[text], 1 << SLOT_BITS)
            good = np.bincount(slot, ~toxic[text], 1 << SLOT_BITS)
            both = np.maximum(bad + good, 1)
            surprise = bad * np.log(np.maximum(bad, 1) / both / share) + good * np.log(np.maximum(good, 1) / both / (1 - share))
            marked |= ((bad > MIN_RATIO * good) & (surprise > np.log(features / CHANCE)))[own]
    return marked & toxic[words.text]


def fit(texts: list[bytes], toxic: np.ndarray) -> ToxicityModel:
    """Fit the chain on labelled texts; without both classes all scores are near 0."""
    size = 1 << SLOT_BITS
    never = ToxicityModel(np.zeros(size, np.float32), -10.0, np.zeros((2, 2)), np.array([-10.0, 0, 0]))
    if toxic.all() or not toxic.any():
        return never
    every = FlatWords(texts, ~LETTERS)
    distinct = _unlike(every, every.hashes(None, _CASELESS))
    texts, toxic = [t for t, d in zip(texts, distinct) if d], toxic[distinct]
    words = FlatWords(texts, ~LETTERS)
    if toxic.all() or not toxic.any() or not len(words):
        return never
    slots = token_slots(words)
    labels = _token_labels(words, slots, toxic)
    chains = Chains.of(words)
    follows = np.flatnonzero(chains.column[1:])
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[follows].astype(int), labels[follows + 1].astype(int)), 1)
    weights, bias, moves = np.zeros(size), np.log((labels.sum() + 1) / (len(labels) + 1)), np.zeros((2, 2))
    weight_steps, bias_steps, move_steps = np.full(size, 1e-6), 1e-6, np.full((2, 2), 1e-6)
    for _ in range(STEPS):
        found, expected = marginals(chains, weights[slots].sum(0) + bias, moves)
        missing = labels - found
        slope = sum(np.bincount(own, missing, size) for own in slots) - 0.01 * weights
        weight_steps += slope ** 2
        weights += 0.5 * slope / np.sqrt(weight_steps)
        slope = missing.sum()
        bias_steps += slope ** 2
        bias += 0.2 * slope / np.sqrt(bias_steps)
        slope = seen - expected - 0.1 * moves
        move_steps += slope ** 2
        moves += 0.1 * slope / np.sqrt(move_steps)
    model = ToxicityModel(weights.astype(np.float32), float(bias), moves, np.zeros(3))
    facts = _summaries(words, model.tokens(words))
    for _ in range(25):  # logistic regression by Newton steps, slightly held back
        chance = 1 / (1 + np.exp(-np.clip(facts @ model.document, -30, 30)))
        slope = facts.T @ (toxic - chance) - 0.1 * model.document
        curve = (facts * (chance * (1 - chance))[:, None]).T @ facts + 0.1 * np.eye(3)
        model.document = model.document + np.linalg.solve(curve, slope)
    return model


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", clean: int = SAMPLE_CLEAN, toxic: int = SAMPLE_TOXIC) -> ToxicityModel:
    """Fit a model on up to ``toxic`` toxic and ``clean`` clean rows of ``labels`` (id, label).

    Only documents of up to ``SAMPLE_CHARACTERS`` are picked.  If that leaves one class
    without any, though documents of both are labelled, it is an error.
    """
    text, label = F.col(text_column), F.col(label_column).cast("int")
    short = docs.where(F.length(text) <= SAMPLE_CHARACTERS).select(id_column, text.cast("binary").alias("text"))
    labelled = labels.where(label.isin(0, 1)).select(id_column, label.alias("label"))
    usable = stored(labelled.join(short.select(id_column), id_column, "left_semi"), "usable-labels")
    picked = [usable.where(F.col("label") == value).orderBy(F.xxhash64(id_column), id_column).limit(most)
              for value, most in ((0, clean), (1, toxic))]
    sample = F.broadcast(picked[0].unionByName(picked[1]))  # at most clean + toxic rows
    rows = short.join(sample, id_column).orderBy(id_column).limit(clean + toxic).select("text", "label").collect()
    if len({r["label"] for r in rows}) < 2:
        if labelled.join(docs.select(id_column), id_column, "left_semi").select("label").distinct().count() == 2:
            raise ValueError(f"no labelled text of up to {SAMPLE_CHARACTERS} characters was found for one of the two classes")
    return fit([bytes(r["text"]) for r in rows], np.array([r["label"] == 1 for r in rows], bool))


def scorer(model: ToxicityModel):
    """A column function from text to its score and toxic spans (code points, end exclusive)."""

    @F.arrow_udf("struct<score: double, spans: array<struct<start: int, end: int>>>")
    def score(texts: pa.Array) -> pa.Array:
        texts = as_bytes(texts)
        scores, spans = [], []
        for piece in pieces(texts):
            words = FlatWords(texts[piece], ~LETTERS)
            toxic = model.tokens(words)
            scores += model.documents(words, toxic).tolist()
            own: list[list[dict]] = [[] for _ in texts[piece]]
            marked = np.flatnonzero(toxic >= 0.5)
            if len(marked):
                characters = np.concatenate([[0], np.cumsum((words.buffer & 0xC0) != 0x80)])
                begins = np.cumsum([0, *(len(t) + 1 for t in texts[piece])])[words.text[marked]]
                new = (np.diff(marked, prepend=-2) != 1) | (np.diff(words.text[marked], prepend=-1) != 0)
                last = np.flatnonzero(np.append(new[1:], True))
                base = characters[begins]
                for text, start, end in zip(words.text[marked[new]].tolist(),
                                            (characters[words.starts[marked]] - base)[new].tolist(),
                                            (characters[words.ends[marked]] - base)[last].tolist()):
                    own[text].append({"start": start, "end": end})
            spans += own
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(spans, kind)], ["score", "spans"])

    return score.asNondeterministic()


def score_documents(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """(id, score, spans) for every row of ``docs``; null and empty texts get a score too.

    Only the text bears on the score.  Repeated rows and rows without an id are
    scored like others; other columns are not read.
    """
    return (docs.select(F.col(id_column), scorer(model)(F.col(text_column).cast("binary")).alias("result"))
            .select(id_column, "result.*"))
