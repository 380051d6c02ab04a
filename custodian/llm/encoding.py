"""Token ids of whole texts, word by word.

Encoding by the tokenizers library costs about a second per megabyte, and
most words of a corpus are repeats.  Where a tokenizer treats words apart from
each other, each distinct word is encoded once per worker and looked up after.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from custodian.llm.memory import WordTable, resident


def tokenizer_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or else in the folder that TOKENIZER_DIR names.

    The file has to be at the same path on every machine.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder(WordTable):
    """Maps a word to its token ids, as bytes of little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        super().__init__(known_words=500_000)  # encoding a word anew is slow
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        apart = self._ids("Ab") + self._ids("c,")
        self.by_word = all(self._ids(f"Ab{space}c,") == apart for space in (" ", "\n", "\t\v\f\r\n  "))
        self.folds_case = self._ids("AZaz") == self._ids("azaz")

    @property
    def vocabulary_size(self) -> int:
        return self.tokenizer.get_vocab_size(with_added_tokens=True)

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def find(self, word: bytes) -> bytes:
        return self._ids(word.decode("utf-8", "replace"))

    def encode(self, text: bytes) -> bytes:
        """The ids the library gives for the whole text, without added special tokens."""
        if not self.by_word:
            return self._ids(text.decode("utf-8", "replace"))
        if self.folds_case:
            folded = text.lower()
            # The strings of special tokens are told from others by their case.
            if not any(s.lower() in folded for s in self.special):
                text = folded
        return b"".join(map(self.__getitem__, text.split()))


def encoder(path: str) -> Encoder:
    """One encoder per worker process; it stays while the worker encodes."""
    return resident(("encoder", path), lambda: Encoder(path))
