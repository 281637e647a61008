"""Token ids of whole texts, with a memory for repeated words."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer, pre_tokenizers

#: Python's ``str.split`` also parts at these control characters, the vocabularies do not.
_ODD_SPACE = regex.compile("[\x1c-\x1f]")
_SPACE = regex.compile("[^\\s\x1c-\x1f]+(?:[\x1c-\x1f]+[^\\s\x1c-\x1f]*)*|[\x1c-\x1f]+[^\\s\x1c-\x1f]*")

#: Words remembered per Python worker; a million take some 200 MB.
WORDS = 1_200_000


class TextEncoder(dict):
    """Maps a text to its ids as little-endian unsigned 32-bit numbers.

    Vocabularies with an end-of-word mark drop white space and never join words,
    so a text's ids are those of its white-space separated parts; these are
    remembered.  Other vocabularies encode each text as a whole.
    """

    def __init__(self, path: str, remembered: int = WORDS):
        super().__init__()
        self.tokenizer, self.remembered = Tokenizer.from_file(path), remembered
        self.by_word = bool(getattr(self.tokenizer.model, "end_of_word_suffix", None))
        self.to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, part: str) -> bytes:
        if part.isalpha() and part < "ɐ" and max(part) < "ɐ":
            # one Latin word is one unit of the vocabulary's split pattern
            lower = "".join(map(str.lower, part))
            units = self.tokenizer.model.tokenize(lower if lower.isascii() else self.to_bytes(lower)[0][0])
            ids = np.array([u.id for u in units], dtype="<u4").tobytes()
        elif part[-1] in ".," and part[:-1].isalpha():
            ids = self[part[:-1]] + self[part[-1]]
        else:
            ids = self._encode(part)
        self[part] = ids
        return ids

    def ids(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.by_word:
            return self._encode(text)
        if len(self) > self.remembered:
            self.clear()
        parts = text.split() if not _ODD_SPACE.search(text) else _SPACE.findall(text)
        return b"".join(map(self.__getitem__, parts))


@lru_cache(maxsize=2)
def encoder(path: str, remembered: int = WORDS) -> TextEncoder:
    """One encoder per file and Python worker."""
    return TextEncoder(path, remembered)
