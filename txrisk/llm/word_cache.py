"""Cache token ids by word to avoid tokenising repeated words."""

import os
from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import count, islice, pairwise
from pathlib import Path

import numpy as np

from txrisk.llm.batches import compute_offsets, concat_ranges

ID_TYPE = np.dtype("<u4")

# Average token budget per word, so the cache holds fewer words if they are unusually long.
_IDS_PER_WORD = 8


def get_tokenizer_path(name: str, directory: str | os.PathLike | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def split_ids(ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Split token ids at the given offsets and return each slice as bytes."""
    data = np.asarray(ids, ID_TYPE).tobytes()
    return [
        data[start:end]
        for start, end in pairwise((offsets * ID_TYPE.itemsize).tolist())
    ]


class WordCache:
    """Caches the token ids from ``encode_words``, with a soft limit of ``capacity`` words."""

    def __init__(self, encode_words: Callable[[list], list[bytes]], capacity: int):
        self._encode_words = encode_words
        self._capacity = capacity
        # Words are indexed on first lookup. Their token ids are stored contiguously in that order.
        self._numbers: dict[str | bytes, int] = defaultdict(count().__next__)
        self._ids = np.zeros(0, ID_TYPE)
        self._offsets = np.zeros(1, np.int64)

    def _keep_first(self, num_words: int) -> None:
        self._numbers = defaultdict(
            count(num_words).__next__, islice(self._numbers.items(), num_words)
        )
        self._ids, self._offsets = (
            self._ids[: self._offsets[num_words]],
            self._offsets[: num_words + 1],
        )

    def encode(self, texts: Iterable[list]) -> list[bytes]:
        """Encode each text, given as a list of words, into packed token ids."""
        num_cached = len(self._offsets) - 1
        max_ids = _IDS_PER_WORD * self._capacity
        if (
            num_cached > self._capacity
            or len(self._ids) > max_ids
            or num_cached != len(self._numbers)
        ):
            # Evict the newest entries, as the words seen first tend to be the most frequent.
            max_words = int(self._offsets.searchsorted(max_ids // 2, side="right")) - 1
            self._keep_first(num_cached := min(self._capacity // 2, max_words))

        get_index = self._numbers.__getitem__
        indexed_texts = [
            np.fromiter(map(get_index, words), np.int64, len(words)) for words in texts
        ]
        if new_words := list(
            islice(reversed(self._numbers), len(self._numbers) - num_cached)
        )[::-1]:
            encoded = self._encode_words(new_words)
            ends = len(self._ids) + compute_offsets(encoded)[1:] // ID_TYPE.itemsize
            self._ids = np.r_[self._ids, np.frombuffer(b"".join(encoded), ID_TYPE)]
            self._offsets = np.r_[self._offsets, ends]

        word_indices = np.concatenate([np.zeros(0, np.int64), *indexed_texts])
        starts = self._offsets.take(word_indices)
        lengths = self._offsets.take(word_indices + 1) - starts
        text_offsets = np.r_[0, np.cumsum(lengths)][compute_offsets(indexed_texts)]
        return split_ids(self._ids.take(concat_ranges(starts, lengths)), text_offsets)
