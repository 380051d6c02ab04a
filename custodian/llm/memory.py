"""What a Python worker keeps between tasks: one learnt object at a time, of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

KNOWN_WORDS = 300_000  # of each of two generations, about 100 MB together
LONGEST = 64  # bytes of a word that is remembered

_kept: dict[Hashable, Any] = {}


def resident(key: Hashable, build: Callable[[], Any]) -> Any:
    """The object that ``build`` makes for ``key``, made once per worker process.

    What was kept for another key goes, so that the stages of a pipeline,
    which share their workers, do not add up.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = build()
    return _kept[key]


def release() -> None:
    """Let go of what other stages have kept; for stages that need their memory for other things."""
    _kept.clear()


class WordTable(dict):
    """Maps words to what ``find`` makes of them and remembers the recent ones.

    A full table becomes the older generation; words found there move on, so
    frequent words are never forgotten.
    """

    def __init__(self, known_words: int | None = None):
        super().__init__()
        self.known_words = known_words or KNOWN_WORDS
        self.older: dict[bytes, Any] = {}

    def find(self, word: bytes) -> Any:
        raise NotImplementedError

    def __missing__(self, word: bytes) -> Any:
        found = self.older.get(word)
        if found is None:
            found = self.find(word)
        if len(word) <= LONGEST:
            if len(self) >= self.known_words:
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found
