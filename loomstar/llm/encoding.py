"""Byte-level encoding of texts of any length, as plain text."""

from __future__ import annotations

import re
from collections.abc import Iterator

import tokenizers

from .packing import byte_level_encoding

# Characters that are encoded at a time, about. Cuts stand before a single blank between two words,
# where these vocabularies have no token across.
PART = 50_000
BETWEEN_WORDS = re.compile(r"(?<=\w) (?=\w)")
# The fast encoder gives up on much longer runs of white space.
LONG_BLANKS = re.compile(r"\s{10000}")


def parts(text: str) -> Iterator[str]:
    """A text in parts; all but the first begin with the blank that they were cut at."""
    start = 0
    while len(text) - start > PART and (cut := BETWEEN_WORDS.search(text, start + PART)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class ByteLevelEncoder:
    """Encodes without special tokens; their names in a text are plain text."""

    def __init__(self, tokenizer_json: str):
        self.json = tokenizer_json
        self.fast = byte_level_encoding(tokenizer_json)
        self.size = self.fast.n_vocab

    def encode(self, text: str) -> list[int]:
        """The ids of a text, or of a part of one."""
        if len(text) >= 10_000 and LONG_BLANKS.search(text):
            slow = tokenizers.Tokenizer.from_str(self.json)
            slow.encode_special_tokens = True
            return slow.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def token_bytes(self) -> list[bytes]:
        """The bytes of each id; none for an id without a token."""
        out = [b""] * self.size
        for token in self.fast.token_byte_values():
            out[self.fast.encode_single_token(token)] = token
        return out
