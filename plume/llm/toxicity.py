"""Toxic spans by a linear-chain conditional random field, and a toxicity score per document.

Labels come per document. They become token labels by asking which words
explain them: words or beginnings of words that hardly occur in clean documents and together cover
the toxic ones. A two-state chain (neutral, toxic) over these hashed features learns from the tokens; its
forward-backward marginals give the offending spans, and their sum and maximum the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plume.llm.text import Words, slices

# A word counts as itself and by its first bytes, so that endings unseen in training matter less.
BEGINNINGS = (None, 6, 5, 4)
HASHED = 1 << 18
FEATURES = len(BEGINNINGS) * HASHED

# The model learns from at most this many documents of each label, those with the
# smallest hashed ids, and this much text in all. Of more text, the longest ones are left out.
TRAIN_DOCUMENTS = 1_000
TRAIN_BYTES = 8 << 20
ROUNDS = 25

# Share of the toxic texts that a further explaining feature has to cover.
COMMON = 0.03


@dataclass
class Chain:
    """Log weights: of the toxic state by feature, of entering it, leaving it and beginning in it."""
    word: np.ndarray
    enter: float = -4.0
    leave: float = -1.0
    begin: float = -4.0
    head: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def marginals(self, emission: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each token is toxic, and that it is while the one before it is not.

        Works on the odds of the two states, for all texts at once from token to token.
        """
        factor = np.exp(np.clip(emission, -30, 30))
        enter, leave, begin = np.exp([self.enter, self.leave, self.begin])
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        first, sizes = offsets[:-1][order], lengths[order]
        longest = int(sizes[0]) if len(sizes) else 0
        active = np.searchsorted(-sizes, -np.arange(longest), "left")  # texts longer than t
        before = np.empty(len(factor))  # odds of the state given the tokens up to here
        after = np.ones(len(factor))  # the same from the tokens behind
        odds = np.full(len(sizes), 0.0)
        for t in range(longest):
            at = first[:active[t]] + t
            odds = odds[:active[t]]
            odds = factor[at] * (begin if t == 0 else (enter + odds) / (1 + odds * leave))
            before[at] = odds
        for t in range(longest - 2, -1, -1):
            at = first[:active[t + 1]] + t
            ahead = factor[at + 1] * after[at + 1]
            after[at] = (leave + ahead) / (1 + enter * ahead)
        toxic = before * after / (1 + before * after)
        entered = np.zeros(len(factor))
        if len(factor) > 1:
            ahead = factor[1:] * after[1:]
            entered[1:] = enter * ahead / (1 + enter * ahead + before[:-1] * (leave + ahead))
        starts = offsets[:-1][lengths > 0]
        entered[starts] = toxic[starts]
        return toxic, entered

    def score(self, toxic: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(_summary(toxic, offsets) @ np.array(self.head), -30, 30)))


def _summary(toxic: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    out = np.zeros((len(offsets) - 1, 3))
    out[:, 0] = 1
    full = np.diff(offsets) > 0
    if full.any():
        out[full, 1] = np.maximum.reduceat(toxic, offsets[:-1][full])
        out[full, 2] = np.log1p(np.add.reduceat(toxic, offsets[:-1][full]))
    return out


def features(words: Words) -> np.ndarray:
    """A row for each entry of BEGINNINGS and a column for each word."""
    return np.stack([(prints % np.uint64(HASHED)).astype(np.int64) + i * HASHED
                     for i, prints in enumerate(words.beginnings(*BEGINNINGS))])


def telling_features(hashed: np.ndarray, text: np.ndarray, label: np.ndarray, least: int = 3) -> np.ndarray:
    """Features that together explain the toxic texts, each the best for those not yet explained.

    A feature qualifies when it is at least 20 times as frequent among toxic texts as among clean ones;
    of equally good ones the longest is taken. Once all texts are explained, the search starts again without
    the features found, as long as it finds common ones.
    """
    pairs = np.unique((text * FEATURES + hashed).ravel())
    text, hashed = pairs // FEATURES, pairs % FEATURES
    count = [np.bincount(hashed[label[text] == side], minlength=FEATURES) / max(1, (label == side).sum()) for side in (0, 1)]
    rare = count[1] > 20 * count[0]
    keep = rare[hashed] & (label[text] == 1)
    text, hashed = text[keep], hashed[keep]
    chosen: list[int] = []
    while True:
        found = len(chosen)
        left_text, left = text, hashed
        while len(left):
            gain = np.bincount(left, minlength=FEATURES)
            best = int(np.argmax(gain))
            if gain[best] < least:
                break
            chosen.append(best)
            keep = ~np.isin(left_text, left_text[left == best])
            left_text, left = left_text[keep], left[keep]
        if len(chosen) == found:
            return np.array(chosen, np.int64)
        keep = ~np.isin(hashed, chosen)
        text, hashed = text[keep], hashed[keep]
        least = max(least, (label == 1).sum() * COMMON)


def fit_chain(texts: pa.Array, label: np.ndarray) -> Chain:
    """Learn a chain from texts and their labels, 1 for toxic."""
    words = Words(texts, fold=True, plain=True)
    offsets, hashed = words.offsets, features(words)
    text = np.repeat(np.arange(len(label)), np.diff(offsets))
    telling = np.zeros(FEATURES, bool)
    telling[telling_features(hashed, text, label)] = True
    tag = (telling[hashed].any(axis=0) & (label[text] == 1)).astype(float)
    starts = np.zeros(len(tag), bool)
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    earlier = np.append(0.0, tag[:-1]) * ~starts
    entered, left = tag * (1 - earlier), earlier * (1 - tag)
    chain = Chain(np.zeros(FEATURES))
    scale, rates = np.full(FEATURES, 1e-6), np.full(3, 1e-6)
    for _ in range(ROUNDS if len(tag) else 0):
        toxic, enters = chain.marginals(chain.word[hashed].sum(axis=0), offsets)
        slope = np.bincount(hashed.ravel(), np.tile(tag - toxic, len(hashed)), FEATURES) - 0.01 * chain.word
        scale += slope**2
        chain.word += slope / np.sqrt(scale) / len(hashed)
        was = np.append(0.0, toxic[:-1]) * ~starts
        leaves = np.maximum(was - (toxic - enters), 0)
        slopes = np.array([(entered - enters)[~starts].sum(), (left - leaves).sum(), (entered - enters)[starts].sum()])
        rates += slopes**2
        chain.enter, chain.leave, chain.begin = np.clip(
            [chain.enter, chain.leave, chain.begin] + 0.3 * slopes / np.sqrt(rates), -12, 3)
    facts, head = _summary(chain.marginals(chain.word[hashed].sum(axis=0), offsets)[0], offsets), np.zeros(3)
    for _ in range(25):  # Newton steps of a slightly damped logistic regression
        guess = 1 / (1 + np.exp(-np.clip(facts @ head, -30, 30)))
        curve = facts.T @ (facts * (guess * (1 - guess))[:, None]) + 0.01 * np.eye(3)
        head = head + np.linalg.solve(curve, facts.T @ (label - guess) - 0.01 * head)
    chain.head = tuple(head)
    return chain


def training_texts(docs: DataFrame, labels: DataFrame, size: int = TRAIN_DOCUMENTS) -> tuple[pa.Array, np.ndarray]:
    """A bounded sample of labelled texts, and their labels; ``labels`` holds doc_id and toxic."""
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    order = Window.partitionBy("toxic").orderBy("_order", "doc_id")
    chosen = (labels.withColumn("_order", F.xxhash64("doc_id")).withColumn("_place", F.row_number().over(order))
              .where(F.col("_place") <= size))
    # at most ``size`` ids of each label, so the texts need not be shuffled
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    rows = rows.withColumn("_size", F.octet_length("text").cast("long"))
    # each label has half of the room for its shortest texts; what is left goes to the shortest of the others
    share = F.sum("_size").over(Window.partitionBy("toxic").orderBy("_size", "doc_id"))
    rows = (rows.withColumn("_more", share > TRAIN_BYTES // 2)
            .withColumn("_sum", F.sum("_size").over(Window.orderBy("_more", "_size", "doc_id")))
            .where(F.col("_sum") <= TRAIN_BYTES).select("text", "toxic").toArrow().combine_chunks())
    if not rows.num_rows:
        return pa.array([], pa.string()), np.empty(0, int)
    return rows.column("text").chunk(0), rows.column("toxic").to_numpy()


def score_toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """One row per document: doc_id, score from 0 to 1, and the array ``spans`` of offending offsets.

    Offsets count code points; end is exclusive. A null or blank text gets the score of no toxic token.
    Only doc_id (which may be null or repeat) and text are read.
    """
    def run(batches):
        for batch in slices(batches):
            words = Words(batch.column("text"), fold=True, plain=True)
            toxic, _ = chain.marginals(chain.word[features(words)].sum(axis=0), words.offsets)
            bad = np.flatnonzero(toxic >= 0.5)
            text = np.searchsorted(words.offsets, bad, "right") - 1
            new = np.append(True, (bad[1:] != bad[:-1] + 1) | (text[1:] != text[:-1]))[:len(bad)]
            last = np.append(new[1:], True)[:len(bad)]
            points = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))  # code points before each byte
            begin = points[words.bounds[:-1]][text[new]]
            spans = pa.StructArray.from_arrays(
                [pa.array((points[words.start[bad[new]]] - begin).astype(np.int32)),
                 pa.array((points[words.end[bad[last]]] - begin).astype(np.int32))], ["start", "end"])
            cuts = np.searchsorted(text[new], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.record_batch([batch.column("doc_id"), pa.array(chain.score(toxic, words.offsets)),
                                   pa.ListArray.from_arrays(cuts, spans)], ["doc_id", "score", "spans"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, score double, spans array<struct<start: int, end: int>>")
