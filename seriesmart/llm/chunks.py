"""Encode texts chunk by chunk, remembering chunks already seen.

A tokenizer that first splits a text at white space gives the same ids when the text is cut
at such a place beforehand. Most words of a corpus repeat, so remembering their ids spares
most of the work; texts where a cut could matter are encoded whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import cache

import numpy as np

#: Entries in each half of a worker's memory, and the longest chunk worth remembering.
MOST_CHUNKS = 600_000
LONGEST_CHUNK = 48
# Byte-level tokenizers split off the last character of a run of white space before a word. So
# only runs of three, or of two at the end, hold a token of several characters.
_LONG_SPACE = re.compile(r"\s\s(?:\s|\Z)")
_WORD = re.compile(r" ?[^\s|]+")
_WORDS_AT_ONCE = 500


class ChunkEncoder:
    """Turns texts into bytes of little-endian unsigned ids through `encode`, which takes a
    list of strings and gives a list of such byte strings.

    With `spaces_matter`, a space belongs to the chunk after it; otherwise white space has no
    ids and capitals have those of small letters.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], spaces_matter: bool, most: int = MOST_CHUNKS):
        self.most = most
        self.encode = encode
        self.spaces_matter = spaces_matter
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}

    def _chunks(self, text: str) -> list[str] | None:
        """Pieces that can be encoded one by one; None if the text must stay whole."""
        if not self.spaces_matter:
            return (text.lower() if _plain(text) else text).replace("\n", " ").split(" ")
        if "\0" in text or _LONG_SPACE.search(text):
            return None
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")

    def _learn(self, missing: set[str]) -> None:
        """Remember the ids of these chunks. A word and the comma or stop after it have their own
        ids, so such a chunk is put together from the two. That needs a letter before the mark
        once capitals are small: İ becomes i and an accent, which would join the mark."""
        known, older = self.known, self.older
        found = {c: older[c] for c in missing if c in older}
        known.update(found)
        missing -= found.keys()
        marked = {c for c in missing if c[-1] in ",." and c[-2:-1].lower()[-1:].isalpha()}
        stems = {x for c in marked for x in (c[:-1], c[-1])}
        plain = [c for c in (missing - marked) | stems if c not in known]
        known.update(zip(plain, self.encode(plain), strict=True))
        known.update({c: known[c[:-1]] + known[c[-1]] for c in marked})

    def __call__(self, texts: list[str]) -> list[bytes]:
        cut = [self._chunks(t) or [t] for t in texts]
        if len(self.known) > self.most:
            # Chunks that return soon enough move back from the older half; others are forgotten.
            self.known, self.older = {"": b""}, self.known
        missing = set().union(*cut) - self.known.keys()
        long = [c for c in missing if len(c) > LONGEST_CHUNK]
        self._learn(missing)
        out = [b"".join(map(self.known.__getitem__, chunks)) for chunks in cut]
        for c in long:
            del self.known[c]
        return out


def _plain(text: str) -> bool:
    """Whether the text is in Latin-1, where small letters don't depend on their neighbours."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@cache
def tokenizer_encoder(path: str, dtype: str, spaces_matter: bool, most: int = MOST_CHUNKS) -> ChunkEncoder:
    """A worker's encoder for a tokenizer file, kept for all its tasks. Strings that look like
    special tokens are ordinary text. `most` limits the chunks it remembers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread for each task
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def ids(texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    # Single words go in by hundreds, with a mark between them that always is a token of its own.
    mark = "\n" if spaces_matter else " | "
    (cut,), width = np.frombuffer(ids([mark])[0], dtype), np.dtype(dtype).itemsize

    def encode(texts: list[str]) -> list[bytes]:
        words = [t for t in texts if _WORD.fullmatch(t)]
        found = {}
        for at in range(0, len(words), _WORDS_AT_ONCE):
            group = words[at:at + _WORDS_AT_ONCE]
            raw = ids([mark.join(group)])[0]
            cuts = (np.flatnonzero(np.frombuffer(raw, dtype) == cut) * width).tolist()
            found.update(zip(group, [raw[a:b] for a, b in zip(
                [0, *[c + width for c in cuts]], [*cuts, len(raw)], strict=True)], strict=True))
        rest = [t for t in texts if t not in found]
        found.update(zip(rest, ids(rest), strict=True))
        return [found[t] for t in texts]

    return ChunkEncoder(encode, spaces_matter, most)
