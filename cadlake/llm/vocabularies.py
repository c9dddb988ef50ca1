"""Public tokenizers, as encoders that tell where in the bytes of a text each token ends.

Long texts are encoded in parts. They are only cut where no tokenizer has a
token across the cut, so the tokens are those of the whole text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np

# How the byte-pair vocabulary splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space runs that are too long for matching the pattern.
LONG_GAP = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

# Characters per part of a long text.
PART = 1 << 16
CUT = re.compile(r"(?<=[a-z]) (?=[a-z])")


def parts(text: str) -> Iterator[str]:
    """A text in parts of about ``PART`` characters, cut between two words; the space there is left out."""
    first = 0
    while len(text) - first > PART and (cut := CUT.search(text, first + PART)):
        yield text[first:cut.start()]
        first = cut.end()
    yield text[first:]


class BytePairs:
    """A byte-pair vocabulary, from a file of base64 tokens with their ranks."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.size = max(self.ranks.values()) + 1

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "size": self.size}

    @cached_property
    def _encoding(self):
        import tiktoken

        return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def lengths(self) -> np.ndarray:
        """Bytes of each token."""
        lengths = np.zeros(self.size, np.int64)
        lengths[list(self.ranks.values())] = [len(token) for token in self.ranks]
        return lengths

    def encode(self, text: str) -> list[int]:
        """The tokens of a text; special tokens in it are plain text.

        The pattern takes a long gap as one piece, except its last character
        if a word follows. Such gaps are passed on as that piece.
        """
        tokens, first = [], 0
        for gap in LONG_GAP.finditer(text):
            last = gap.end() - (gap.end() < len(text))
            tokens += self._encoding.encode_ordinary(text[first:gap.start()])
            tokens += self._encoding._encode_single_piece(text[gap.start():last])
            first = last
        return tokens + self._encoding.encode_ordinary(text[first:]) if first else self._encoding.encode_ordinary(text)

    def count(self, text: str) -> int:
        """How many tokens a text has."""
        first, *others = parts(text)
        return len(self.encode(first)) + sum(len(self.spaced(part)) for part in others)

    def spaced(self, text: str) -> list[int] | None:
        """The tokens of a space and ``text``."""
        return self.encode(" " + text)


class SentencePieces:
    """A sentence-piece model, from its file. It puts a space before each text itself."""

    def __init__(self, model_file: str):
        with open(model_file, "rb") as model:
            self.model = model.read()
        self.size = self._processor.vocab_size()

    def __getstate__(self) -> dict:
        return {"model": self.model, "size": self.size}

    @cached_property
    def _processor(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def tokens(self) -> list[bytes]:
        """The bytes of each token. Control tokens have a byte that occurs in no text."""
        p = self._processor
        return [bytes([int(p.id_to_piece(k)[3:-1], 16)]) if p.is_byte(k) else b"\xff" if p.is_control(k) or p.is_unknown(k)
                else p.id_to_piece(k).replace("▁", " ").encode() for k in range(self.size)]

    @cached_property
    def lengths(self) -> np.ndarray:
        """Bytes of each token."""
        return np.array([len(token) for token in self.tokens])

    def spaced(self, text: str) -> list[int] | None:
        """The tokens of a space and ``text`` (none if the model changes the text)."""
        found = self._processor.encode(text)
        return found if b"".join(map(self.tokens.__getitem__, found)) == b" " + text.encode() else None
