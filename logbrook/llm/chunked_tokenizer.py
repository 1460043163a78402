"""Exact encoding with the tokenizers library that encodes each distinct chunk once.

Natural text repeats its words, while the library encodes every occurrence
anew.  A text is cut where white space begins; pre-tokenizers of word and
byte-level BPE vocabularies never join characters across such a cut, so the
ids of the chunks, put together, are the ids of the text.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array

import numpy as np

#: The characters with Unicode's White_Space property.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
#: Python's own notion of white space also holds four control characters, so
#: this finds every pair of neighbouring white space and some more.
TWO_SPACES = re.compile(r"\s\s")

#: Letters that stay single letters in every normal form and case: ASCII, Latin-1 and Latin Extended-A without U+0130.
LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u017f"
#: A line end, a word and up to three marks behind it (no apostrophe, which may join letters to one token).
WORD = re.compile(f"(\n?)([{LETTERS}]+)([!-&(-/:-@[-`{{-~]{{0,3}})")

#: Chunks remembered per Python worker, about 150 bytes each.
CACHED_CHUNKS = 1_000_000

_loaded: dict[str, "ChunkedTokenizer"] = {}


def shared_tokenizer(spec: str) -> "ChunkedTokenizer":
    """One tokenizer per Python worker and vocabulary, so that tasks share its cache."""
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in _loaded:
        _loaded[key] = ChunkedTokenizer(spec)
    return _loaded[key]


class _Cache(dict):
    """Maps a chunk to its packed ids.

    ``lead`` is what a key leaves out, ``form`` what the library's model sees of it.
    """

    form = ""

    def __init__(self, lead: str):
        self.lead = lead

    def chunk(self, key: str) -> str:
        return key if key[:1] == "\n" else self.lead + key


class ChunkedTokenizer:
    """Encodes whole texts to uint32 arrays, adding no tokens of its own.

    A string that spells a special token becomes that token, as with the
    library, or ordinary text with ``special_as_text``.
    """

    def __init__(self, spec: str, cached_chunks: int = CACHED_CHUNKS, special_as_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_str(spec)
        self.library.encode_special_tokens = special_as_text
        added = {} if special_as_text else self.library.get_added_tokens_decoder()
        self.special = {token.content: np.array([i], "<u4") for i, token in added.items()}
        self.at_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.cached_chunks = cached_chunks
        self.spaced, self.exact = _Cache(" "), _Cache("")
        for cache in (self.spaced, self.exact):
            cache.form = self._form(cache.chunk("a"))[:-1]
        letters = filter(re.compile(f"[{LETTERS}]").match, map(chr, range(0x180)))
        self.letter_forms = {ord(letter): self._form("a" + letter)[1:] for letter in letters}
        self.marks = {"": b"", "\n": self.whole("\n").tobytes()}

    def whole(self, text: str) -> np.ndarray:
        """The library's own ids of a text, for comparison."""
        return np.asarray(self.library.encode(text, add_special_tokens=False).ids, "<u4")

    def _packed(self, cache: _Cache, keys: list[str]) -> bytes:
        try:
            return b"".join(map(cache.__getitem__, keys))
        except KeyError:
            fresh = self._fresh(cache, [key for key in dict.fromkeys(keys) if key not in cache])
        if len(cache) + len(fresh) <= self.cached_chunks:
            cache.update(fresh)
            return b"".join(map(cache.__getitem__, keys))
        return b"".join([fresh[key] if key in fresh else cache[key] for key in keys])

    def _fresh(self, cache: _Cache, keys: list[str]) -> dict[str, bytes]:
        """Packed ids of chunks that the cache lacks.

        To the pre-tokenizer a line end and closing punctuation are words of
        their own, so such chunks need only the plain word's ids.  Plain words
        pass the library's normaliser and pre-tokenizer in a known form and go
        straight to its model.
        """
        fresh: dict[str, bytes] = {}
        others = []
        for key in keys:
            found = WORD.fullmatch(key)
            if not found:
                others.append(key)
                continue
            line_end, word, marks = found.groups()
            packed = self._word(self.exact if line_end else cache, word)
            if marks not in self.marks:
                self.marks[marks] = self.whole(marks).tobytes()
            fresh[key] = self.marks[line_end] + packed + self.marks[marks]
        if others:
            found = self.library.encode_batch_fast([cache.chunk(key) for key in others], add_special_tokens=False)
            fresh.update((key, array("I", x.ids).tobytes()) for key, x in zip(others, found))
        return fresh

    def _word(self, cache: _Cache, word: str) -> bytes:
        """Packed ids of a word of plain letters."""
        packed = cache.get(word)
        if packed is None:
            tokens = self.library.model.tokenize(cache.form + word.translate(self.letter_forms))
            packed = array("I", [token.id for token in tokens]).tobytes()
            if len(cache) < self.cached_chunks:
                cache[word] = packed
        return packed

    def _form(self, chunk: str) -> str:
        """What the library's model gets to see of a chunk that is one word."""
        if self.library.normalizer:
            chunk = self.library.normalizer.normalize_str(chunk)
        return self.library.pre_tokenizer.pre_tokenize_str(chunk)[0][0]

    def encode(self, text: str) -> np.ndarray:
        if not any(map(text.__contains__, self.special)):
            return self._encode(text)
        parts = self.at_special.split(text)
        return np.concatenate([self.special[part] if k % 2 else self._encode(part) for k, part in enumerate(parts)])

    def _encode(self, text: str) -> np.ndarray:
        if TWO_SPACES.search(text):
            packed = self._packed(self.exact, CHUNKS.findall(text))
        else:
            first, *rest = text.replace("\n", " \n").split(" ")
            packed = (self._packed(self.exact, [first]) if first else b"") + self._packed(self.spaced, rest)
        return np.frombuffer(packed, "<u4")
