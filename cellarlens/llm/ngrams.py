"""Hashes of a text's character n-grams, computed for the whole text at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import regex

_LETTER = regex.compile(r"\p{L}")
_BLOCK = 1 << 20  # characters hashed at once, so that a huge text needs little memory
_SPACE = np.uint64(32)


class GramHasher:
    """Turns texts into 64-bit hashes of their character n-grams.

    Texts are lower-cased; each run of characters that are no letters counts as one
    space, and the text begins and ends with one.  N-grams therefore know where words
    begin and end.  A text without a letter has none.
    """

    def __init__(self, sizes: tuple[int, ...]):
        self.sizes = sizes
        self._kind = np.zeros(0x110000, dtype=np.uint8)  # 0 not seen yet, 1 other, 2 letter

    def _letters(self, codes: np.ndarray) -> np.ndarray:
        kinds = self._kind[codes]
        if not kinds.all():
            for code in np.unique(codes[kinds == 0]).tolist():
                self._kind[code] = 2 if _LETTER.match(chr(code)) else 1
            kinds = self._kind[codes]
        return kinds == 2

    def _blocks(self, text: str) -> Iterator[str]:
        start = 0
        while len(text) - start > _BLOCK:
            end = text.find(" ", start + _BLOCK, start + 2 * _BLOCK)
            end = start + _BLOCK if end < 0 else end
            yield text[start:end]
            start = end
        yield text[start:]

    def __call__(self, text: str) -> Iterator[np.ndarray]:
        """One array of hashes per n-gram size and block of text, in text order."""
        for block in self._blocks(text):
            raw = np.frombuffer(block.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
            letter = self._letters(raw)
            if not letter.any():
                continue
            kept = letter.copy()
            kept[1:] |= letter[:-1]  # the first character after a word stands for the gap
            codes = np.where(letter, raw, 32)[kept].astype(np.uint64)
            codes = np.concatenate(([_SPACE], codes, [_SPACE] if letter[-1] else []))
            codes = codes.astype(np.uint64)
            rolled = codes
            for n in range(1, max(self.sizes) + 1):
                if n > 1:
                    rolled = rolled[:-1] * np.uint64(0x100000001B3) + codes[n - 1:]
                if n in self.sizes and len(rolled):
                    mixed = rolled * np.uint64(0x9E3779B97F4A7C15)
                    mixed ^= mixed >> np.uint64(32)
                    yield mixed * np.uint64(0xD6E8FEB86659FD93)
