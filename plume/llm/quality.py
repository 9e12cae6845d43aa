"""Text quality without labels: heuristic labellers, their estimated accuracies, and a linear scorer.

Each labeller votes that a text is good or junk, or abstains. Expectation-maximisation over
the counts of all vote patterns estimates how accurate each one is and how likely a text
with given votes is good. A linear scorer over hashed word shapes learns these
probabilities from a bounded sample, so that it also judges texts on which most labellers abstain.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plume.llm.text import Words, slices

JUNK, ABSTAIN, GOOD = 0, 1, 2

# With fewer words the labellers abstain; below the second limit the scorer leans towards the average text.
FEW_WORDS = 5
SHORT_WORDS = 20
# Labeller: its vote, and the share of words that has to show its sign for it not to abstain.
# Each kind of junk is sought by two labellers, so that they can confirm each other.
LABELLERS = {
    "repeated": (JUNK, 0.3), "repeated_two_apart": (JUNK, 0.2),
    "capital": (JUNK, 0.5), "doubled_stops": (JUNK, 0.3),
    "stacked_signs": (JUNK, 0.2), "mostly_signs": (JUNK, 0.3),
    "signs_only": (JUNK, 0.2), "beside_signs": (JUNK, 0.4),
    "plain_new_word": (GOOD, 0.7),
}

# Votes of a text as one number, a digit for each labeller.
PLACES = 3 ** np.arange(len(LABELLERS))

# The scorer learns from the texts with the smallest hashed ids.
TRAIN_DOCUMENTS = 4_000
HASHED = 4_096
KEEP_FROM = 0.5

_UPPER, _LOWER, _DIGIT, _STOP, _SIGN = range(5)
_CLASS = np.array([_UPPER if 65 <= b < 91 else _LOWER if b >= 97 and chr(b).isalpha() or b >= 128 else
                   _DIGIT if 48 <= b < 58 else _STOP if chr(b) in ".,;:!?'\"()-" else _SIGN for b in range(256)])


def _word_facts(words: Words) -> dict[str, np.ndarray]:
    """What each labeller looks for, word by word."""
    kind = _CLASS[words.data]
    count = lambda k: (lambda total: total[words.end] - total[words.start])(np.append(0, np.cumsum(kind == k)))
    upper, lower, digits, stops, signs = map(count, range(5))
    prints = words.fingerprints()
    same = np.append(False, prints[1:] == prints[:-1])[:len(prints)]
    same[words.offsets[:-1][np.diff(words.offsets) > 0]] = False
    again = np.append([False, False], prints[2:] == prints[:-2])[:len(prints)]
    again[np.minimum(words.offsets[:-1] + 1, len(prints) - 1)[np.diff(words.offsets) > 0]] = False
    letters, size = upper + lower, words.end - words.start
    bare = letters + digits == 0
    return {
        "repeated": same, "repeated_two_apart": again, "capital": (upper > 1) & (upper * 2 > letters),
        "doubled_stops": stops > 1, "stacked_signs": (letters > 0) & (signs > 1), "mostly_signs": signs * 3 > size,
        "signs_only": bare, "beside_signs": np.append(False, bare[:-1]) | np.append(bare[1:], False) if len(bare) else bare,
        "plain_new_word": ~same & (letters > 0) & (upper <= 1) & (letters + stops == size) & (stops <= 1),
    }


def votes(words: Words, facts: dict[str, np.ndarray] | None = None) -> np.ndarray:
    """One row a text and one column a labeller: JUNK, ABSTAIN or GOOD."""
    facts, lengths = facts or _word_facts(words), np.diff(words.offsets)
    out = np.full((len(lengths), len(LABELLERS)), ABSTAIN)
    for column, (name, (vote, least)) in enumerate(LABELLERS.items()):
        share = np.diff(np.append(0, np.cumsum(facts[name]))[words.offsets]) / np.maximum(lengths, 1)
        out[(share >= least) & (lengths >= FEW_WORDS), column] = vote
    return out


def _patterns(codes: np.ndarray) -> np.ndarray:
    return codes[:, None] // PLACES % 3


@dataclass
class LabelModel:
    """Share of good texts, and how often each labeller is right when it votes."""
    good: float
    accuracy: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Probability that a text with these votes is good."""
        weight = np.log(self.accuracy / (1 - self.accuracy))
        return 1 / (1 + np.exp(-np.clip(np.log(self.good / (1 - self.good)) + (patterns - ABSTAIN) @ weight, -50, 50)))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, good: float = 0.9, rounds: int = 100) -> LabelModel:
    """Estimate labeller accuracies and the share of good texts from vote patterns and their counts.

    Begins with labellers that are right 19 times in 20 and counts ten such votes of each as seen.
    """
    model = LabelModel(good, np.full(patterns.shape[1], 0.95))
    for _ in range(rounds):
        belief = model.posterior(patterns)
        right = ((patterns == GOOD) * belief[:, None] + (patterns == JUNK) * (1 - belief)[:, None]) * counts[:, None]
        cast = (patterns != ABSTAIN) * counts[:, None]
        model = LabelModel(float((belief @ counts + 9) / (counts.sum() + 10)), np.clip(
            (right.sum(axis=0) + 9.5) / (cast.sum(axis=0) + 10), 0.5, 0.999))
    return model


def _shapes(words: Words, facts: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shapes of words and of neighbouring pairs with their share in the text: text-major codes and weights."""
    code = np.zeros(len(words.start), np.int64)
    for name in LABELLERS:
        code = code * 2 + facts[name]
    code = code * 25 + _CLASS[words.data[words.start]] * 5 + _CLASS[words.data[words.end - 1]]
    code = code * 8 + np.minimum((words.end - words.start) // 3, 7)
    lengths = np.diff(words.offsets)
    text = np.repeat(np.arange(len(lengths)), lengths)
    pair = code[1:] * 1_000_003 + code[:-1] + 7
    keys = np.concatenate([text * HASHED + code * 2_654_435_761 % 2**32 % HASHED,
                           (text[1:] * HASHED + pair * 2_654_435_761 % 2**32 % HASHED)[text[1:] == text[:-1]]])
    keys, count = np.unique(keys, return_counts=True)
    return keys, count / np.maximum(lengths, SHORT_WORDS)[keys // HASHED]


def _logit(weights: np.ndarray, keys: np.ndarray, share: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(keys // HASHED, share * weights[keys % HASHED], n) + weights[HASHED]


def fit_scorer(target: np.ndarray, keys: np.ndarray, share: np.ndarray, good: float, rounds: int = 300) -> np.ndarray:
    """Weights of hashed shapes and a constant, by logistic regression on the texts' probabilities of being good."""
    weights, scale = np.zeros(HASHED + 1), np.full(HASHED + 1, 1e-6)
    weights[HASHED] = np.log(good / (1 - good))
    for _ in range(rounds):
        off = target - 1 / (1 + np.exp(-np.clip(_logit(weights, keys, share, len(target)), -30, 30)))
        slope = np.append(np.bincount(keys % HASHED, share * off[keys // HASHED], HASHED), off.sum()) - 0.01 * weights
        scale += slope**2
        weights += 0.5 * slope / np.sqrt(scale)
    return weights


def _examples(batches):
    """Votes and hashed shapes of each text: all that the scorer learns from."""
    for batch in slices(batches):
        words = Words(batch.column("text"))
        facts = _word_facts(words)
        keys, share = _shapes(words, facts)
        cuts = np.searchsorted(keys, np.arange(batch.num_rows + 1) * HASHED).astype(np.int32)
        yield pa.record_batch([pa.array(votes(words, facts) @ PLACES), pa.ListArray.from_arrays(cuts, (keys % HASHED).astype(np.int16)),
                               pa.ListArray.from_arrays(cuts, share.astype(np.float32))], ["pattern", "keys", "shares"])


def score_quality(docs: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """One row per document: doc_id, score (the probability that it is good text) and kept.

    A null or blank text gets the share of good texts as its score. Only doc_id (which may be null or
    repeat) and text are read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def vote(batches):
        for batch in slices(batches):
            codes, counts = np.unique(votes(Words(batch.column("text"))) @ PLACES, return_counts=True)
            yield pa.record_batch([pa.array(codes), pa.array(counts)], ["pattern", "n"])
    seen = docs.mapInArrow(vote, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).toPandas()
    model = fit_label_model(_patterns(seen.pattern.to_numpy(np.int64)), seen.n.to_numpy(float))
    order = F.xxhash64("doc_id")
    last = docs.select(order.alias("at")).orderBy("at").limit(TRAIN_DOCUMENTS).agg(F.max("at")).first()[0]
    sample = (docs.where(order <= F.lit(last)).limit(TRAIN_DOCUMENTS)
              .mapInArrow(_examples, "pattern long, keys array<smallint>, shares array<float>").toArrow().combine_chunks())
    text = np.repeat(np.arange(sample.num_rows), pc.list_value_length(sample.column("keys")).to_numpy())
    weights = fit_scorer(model.posterior(_patterns(sample.column("pattern").to_numpy())),
                         text * HASHED + pc.list_flatten(sample.column("keys")).to_numpy(),
                         pc.list_flatten(sample.column("shares")).to_numpy().astype(float), model.good)

    def score(batches):
        for batch in slices(batches):
            words = Words(batch.column("text"))
            logit = _logit(weights, *_shapes(words, _word_facts(words)), batch.num_rows)
            chance = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
            chance[np.diff(words.offsets) == 0] = model.good
            yield pa.record_batch([batch.column("doc_id"), pa.array(chance), pa.array(chance >= keep_from)],
                                  ["doc_id", "score", "kept"])
    return docs.mapInArrow(score, "doc_id long, score double, kept boolean")
