"""Token ids of whole texts, exactly as a word-splitting tokenizer file gives them."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cellarlens.llm.word_memo import WordMemo

# Texts of these characters only are lower-cased and split here as the tokenizer does it
_OTHER_CHARACTER = re.compile("[^\t\n\r\x20-\x7e¡-±´-¸º»¿-ÿ]")
# The tokenizer's own split pattern: contractions, runs of letters, single digits, runs of the rest
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
_BLOCK = 1 << 20  # characters taken apart at once


def _byte_letters() -> list[str]:
    """The character that byte-level BPE writes for each byte: itself where it prints, else the next from 256 on."""
    printing = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in printing else next(others)) for byte in range(256)]


class WordTokenizer(WordMemo):
    """Encodes texts word by word, remembering the ids of words it has seen.

    For byte-level BPE tokenizers that lower-case, drop white space and encode each word,
    digit and run of punctuation by itself.  Texts in Latin script take this path: Arrow
    splits a block of them and finds its distinct words, each distinct word is encoded
    once, and the texts' ids are gathered from those.  Texts with other characters or with
    a special token's name go to the tokenizer whole.

    It is itself the memory of its words, so it refers to nothing that refers back to it
    and is freed as soon as a task is done with it.
    """

    def __init__(self, path: str):
        super().__init__(limit=200_000)
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def compute(self, word: str) -> bytes:
        if not word.isalpha():
            pieces = _PIECES.findall(word)
            if len(pieces) > 1:
                return b"".join(map(self.__getitem__, pieces))
        return self._piece(word)

    def _piece(self, piece: str) -> bytes:
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(self.letters)
        return array("I", [token.id for token in self.model.tokenize(piece)]).tobytes()

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _is_plain(self, text: str) -> bool:
        return not (_OTHER_CHARACTER.search(text) or any(name in text for name in self.special))

    def _block(self, texts: list[str]) -> Iterator[bytes]:
        plain = [self._is_plain(text) for text in texts]
        words = pc.ascii_split_whitespace(pa.array(
            [text.lower() if here else "" for text, here in zip(texts, plain, strict=True)], pa.large_string()))
        coded = words.values.dictionary_encode()
        # numpy hands out all strings at once; to_pylist wraps each one first and takes ten times as long
        known = [self[word] for word in coded.dictionary.to_numpy(zero_copy_only=False)]
        ids = np.frombuffer(b"".join(known), dtype="<u4")
        sizes = np.fromiter(map(len, known), dtype=np.int32, count=len(known)) // 4
        starts = np.cumsum(sizes, dtype=np.int32) - sizes
        word = coded.indices.to_numpy(zero_copy_only=False)
        lengths = sizes[word]
        ends = np.concatenate(([0], np.cumsum(lengths)))  # of each word of the block, in ids
        at = np.repeat((starts[word] - ends[:-1]).astype(np.int32), lengths)
        at += np.arange(len(at), dtype=np.int32)
        gathered = ids[at].tobytes()
        bounds = 4 * ends[words.offsets.to_numpy()]
        for text, here, first, last in zip(texts, plain, bounds, bounds[1:], strict=False):
            yield gathered[first:last] if here else self.whole(text)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids, in order, as little-endian unsigned 32-bit numbers."""
        block, size = [], 0
        for text in texts:
            block.append(text)
            size += len(text)
            if size >= _BLOCK:
                yield from self._block(block)
                block, size = [], 0
        if block:
            yield from self._block(block)
