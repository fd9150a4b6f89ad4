"""Token ids of texts with a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
from tokenizers import Tokenizer

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Where byte-level BPE always cuts: words with the space before them, marks that end a word, other white space.
CHUNK = re.compile(
    rf" ?[A-Za-z\xdf-\xf6\xf8-\xff]++(?=[.,:;!?|]++(?:[{_SPACE}]|\Z))| ?[^{_SPACE}]++|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Words that the tokenizer gets as the lines of one text.
LINES = 256


class Encoder:
    """Encodes texts with a tokenizer file, given as its JSON content.

    Words repeat, so the tokenizer encodes each distinct one once and its ids are kept.
    Added tokens such as <|endoftext|> keep their single ids; as they change where the
    text around them is cut, texts with one are encoded whole.
    """

    def __init__(self, definition: str, max_chars: int = 1 << 24) -> None:
        parts = json.loads(definition)
        splitter = parts["pre_tokenizer"]
        if splitter["type"] != "ByteLevel" or splitter.get("add_prefix_space") or parts.get("normalizer"):
            raise ValueError("only byte-level BPE without normalizer or prefix space is supported")
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [t["content"] for t in parts.get("added_tokens", ())]
        self.line_feed = self._each(["\n"])[0]
        self.known: dict[str, bytes] = {}
        self.known_chars, self.max_chars = 0, max_chars

    def ids(self, texts: Sequence[str]) -> list[bytes]:
        """Unsigned 32-bit ids of each text, in the machine's (little-endian) order."""
        if self.known_chars > self.max_chars:
            self.known.clear()
            self.known_chars = 0
        whole = {text for text in texts if any(a in text for a in self.added)}
        chunks = [[text] if text in whole else CHUNK.findall(text) for text in texts]
        new = set(filterfalse(self.known.__contains__, chain.from_iterable(chunks)))
        # texts with added tokens and white space go one by one, words many at a time
        apart = [chunk for chunk in new if chunk in whole or chunk.isspace()]
        words = list(new.difference(apart))
        self.known.update(zip(apart, self._each(apart), strict=True))
        self.known.update(zip(words, self._as_lines(words), strict=True))
        self.known_chars += sum(map(len, new))
        return [b"".join(map(self.known.__getitem__, own)) for own in chunks]

    def _each(self, texts: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _as_lines(self, words: list[str]) -> list[bytes]:
        """Ids of words, which the tokenizer gets as lines of longer texts.

        Byte-level BPE always cuts at a line feed between words, and no word holds one, so its
        id tells where a word ends.  This saves most of what a call for each word costs."""
        if len(self.line_feed) != 4:
            return self._each(words)
        ids = b"".join(self._each(["".join(f"{word}\n" for word in words[k:k + LINES]) for k in range(0, len(words), LINES)]))
        ends = 4 * np.flatnonzero(np.frombuffer(ids, np.uint32) == np.frombuffer(self.line_feed, np.uint32))
        return [ids[a:b] for a, b in zip([0, *(ends + 4).tolist()], ends.tolist())]


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """One encoder per worker process and tokenizer definition."""
    return Encoder(definition)
