"""Token ids of whole texts, encoding each distinct word once per worker."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from plume.llm.text import Words

# Words kept between batches, at about 30 bytes each; then the store starts anew.
KEPT_WORDS = 2_000_000


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class IdStore:
    """Token ids of text units by fingerprint; ``code`` turns a list of new units into all ids and counts."""

    def __init__(self, code: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.code = code
        self._empty()

    def _empty(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.at = np.empty(0, np.int64)
        self.count = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _learn(self, keys: np.ndarray, units: list[str]) -> None:
        ids, count = self.code(units)
        at = np.concatenate([self.at, len(self.ids) + np.cumsum(count) - count])
        count = np.concatenate([self.count, count])
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys, self.at, self.count = keys[order], at[order], count[order]

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after the other, and each text's bounds."""
        coded = pa.array(words.fingerprints()).dictionary_encode()
        keys, which = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        if len(self.keys) > KEPT_WORDS:
            self._empty()
        place = np.searchsorted(self.keys, keys)
        new = np.append(self.keys, np.uint64(0))[place] != keys
        new |= place == len(self.keys)
        if new.any():
            where = np.empty(len(keys), np.int64)
            where[which[::-1]] = np.arange(len(which))[::-1]
            spans = zip(words.start[where[new]].tolist(), words.end[where[new]].tolist())
            data = memoryview(words.data)
            self._learn(keys[new], [str(data[a:b], "utf-8") for a, b in spans])
            place = np.searchsorted(self.keys, keys)
        count = self.count[place][which]
        ends = np.cumsum(count)
        spot = np.repeat(self.at[place][which] - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)
        return self.ids[spot], np.append(0, ends)[words.offsets]


class WordEncoder:
    """Ids of texts under a tokenizer that never joins words across white space."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.store = IdStore(self._code)

    def _code(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode one text of a word per line, and tell the words apart by where tokens begin."""
        coded = self.tokenizer.encode_batch(["\n".join(words)], add_special_tokens=False)[0]
        begins = np.cumsum([0] + [len(x) + 1 for x in words])
        spans = np.array(coded.offsets, np.int64).reshape(-1, 2)
        return np.array(coded.ids, np.uint32), np.diff(np.searchsorted(spans[:, 0], begins))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after the other, and each text's bounds."""
        return self.store.encode(Words(texts))


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
