"""A bounded memory of encoded words for tokenizer tasks."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa


class WordCache(dict):
    """Maps a piece of text to what ``encode`` makes of it; misses are filled on lookup.

    Two generations of at most ``size`` entries each: when the young one is full it
    becomes the old one, and entries met again move back.  Frequent words so stay
    while rare ones leave, in bounded memory.
    """

    def __init__(self, encode: Callable[[str], bytes], size: int = 300_000):
        super().__init__()
        self._encode, self._size, self._old = encode, size, {}

    def forget(self) -> None:
        """Give the memory back, at the end of a task: workers live on into stages that need theirs."""
        self.clear()
        self._old = {}
        pa.default_memory_pool().release_unused()

    def __missing__(self, word: str) -> bytes:
        found = self._old.get(word)
        if found is None:
            found = self._encode(word)
        if len(self) >= self._size:
            self._old = dict(self)
            self.clear()
        self[word] = found
        return found
