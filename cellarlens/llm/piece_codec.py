"""SentencePiece encoding and decoding of whole texts, by a streaming Viterbi search.

For a BPE model the best segmentation of every prefix is unique, and a sequence of pieces
is right exactly when each two neighbours are what the model makes of their joined text.
The search therefore keeps one backpointer per position.  A piece has a maximum length,
so only that many positions can still be continued; once all their backpointer paths pass
through one boundary, the pieces before it are final, are given out and forgotten.  Memory
stays at a few piece lengths however long the text is.

Words recur, and where no piece spans the boundary between two characters the paths always
converge, so tasks remember the ids of the stretches between such boundaries.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from zlib import crc32

import pandas as pd
from ahocorasick import Automaton
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor

from cellarlens.llm.word_memo import WordMemo

_SPACE = "▁"
_NEVER, _EVER = float("-inf"), float("inf")
_WORDS = re.compile("▁*[^▁]+|▁+$")


class PieceCodec:
    """Encoder and decoder for one model file (BPE, no text normalization, byte fallback)."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        names = [model.id_to_piece(i) for i in range(size)]
        self.byte_ids = {int(names[i], 16) if names[i][:2] == "0x" else int(names[i][3:5], 16): i
                         for i in range(size) if model.is_byte(i)}
        normal = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i)
                                                 or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {names[i]: i for i in normal}
        self.scores = {names[i]: model.get_score(i) for i in normal}
        self.longest = max(map(len, self.ids))
        self.block = 4 * self.longest
        self.pieces = Automaton()
        known = {character for piece in self.ids for character in piece}
        for piece in known.union(self.ids):
            self.pieces.add_word(piece, piece)
        self.is_plain = re.compile(f"▁?[{''.join(filter(str.isalpha, known))}]+").fullmatch
        self.pieces.make_automaton()
        self.joined = {piece[i:i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.octets = [b""] * size
        for piece, i in self.ids.items():
            self.octets[i] = piece.replace(_SPACE, " ").encode()
        for value, i in self.byte_ids.items():
            self.octets[i] = bytes([value])
        self.neighbours = lru_cache(maxsize=300_000)(self._neighbours)
        self.endings = WordMemo(lambda piece: self._edge(piece, -1))
        self.beginnings = WordMemo(lambda piece: self._edge(piece, 0))
        self.piece_ids = WordMemo(self._piece_ids)
        self.words = WordMemo(self._word)

    def _merged(self, text: str) -> list[str]:
        """What the model makes of a short text: the best-scored pair is joined first, the leftmost of equals."""
        return self._merges(text)[-1][1]

    def _merges(self, text: str) -> list[tuple[float, list[str]]]:
        """The parts of a short text after every step of joining it, each with the score of that step."""
        parts, score = list(text), self.scores.get
        steps = [(_EVER, parts)]
        while True:
            best, at = _NEVER, 0
            for i in range(1, len(parts)):
                found = score(parts[i - 1] + parts[i], _NEVER)
                if found > best:
                    best, at = found, i
            if not at:
                return steps
            parts = [*parts[:at - 1], parts[at - 1] + parts[at], *parts[at + 1:]]
            steps.append((best, parts))

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]] | None:
        """The parts that stand at one side (0 or -1) of ``piece`` while it is joined, and the score that ends each.

        None if the scores of its steps don't fall, so that they don't tell the order of steps.
        """
        steps = self._merges(piece)
        scores = [score for score, _ in steps]
        if len(steps[-1][1]) > 1 or any(after > before for before, after in zip(scores, scores[1:])):
            return None
        edge = [(before[side], score) for (_, before), (score, after) in zip(steps, steps[1:]) if before[side] != after[side]]
        return [*edge, (piece, _NEVER)]

    def _neighbours(self, left: str, right: str) -> bool:
        """Whether the model leaves two pieces apart when it joins their characters.

        Each piece is joined as it would be alone, best score first, unless a part at the end
        of one and a part at the start of the other make a better piece.  Only the parts that
        meet at the seam at the same time have to be compared.
        """
        if not left:
            return self._merged(right) == [right]
        if (ours := self.endings[left]) is None or (theirs := self.beginnings[right]) is None:
            return self._merged(left + right) == [left, right]
        score, i, k = self.scores.get, 0, 0
        while True:
            (end, own), (start, other) = ours[i], theirs[k]
            across = score(end + start, _NEVER)
            if own >= other:
                if across > own:
                    return False
                if own == _NEVER:
                    return True
                i += 1
            elif across >= other:
                return False
            else:
                k += 1

    def _piece_ids(self, piece: str) -> list[int]:
        known = self.ids.get(piece)
        return [known] if known is not None else [self.byte_ids[x] for x in piece.encode("utf-8", "replace")]

    def search(self, text: str) -> Iterator[int]:
        """The ids of a text with ``▁`` for spaces, each given out once no later character can change it.

        The text is taken in blocks of a few piece lengths.  After each block, the pieces
        before the boundary on which all surviving paths converge are given out and forgotten.
        """
        matches, neighbours = self.pieces.iter(""), self.neighbours
        last, done, base = {0: ""}, 0, 0  # position: the piece that ends there on the best path
        for start in range(0, len(text), self.block):
            matches.set(text[start:start + self.block])
            for end, piece in matches:  # at each position the longest piece comes first
                if end >= done and neighbours(last[end + 1 - len(piece)], piece):
                    done = end + 1
                    last[done] = piece
            if start + self.block < len(text):
                common = self._converged(last, base, done)
                yield from self._path(last, base, common)
                last, base = {at: piece for at, piece in last.items() if at >= common}, common
        yield from self._path(last, base, done)

    def _converged(self, last: dict[int, str], base: int, end: int) -> int:
        """The latest boundary on the paths of all positions at which a later piece can start."""
        live = set(range(max(base, end - self.longest + 1), end + 1))
        while len(live) > 1:
            furthest = max(live)
            live.remove(furthest)
            live.add(max(base, furthest - len(last[furthest])))
        return live.pop()

    def _path(self, last: dict[int, str], base: int, end: int) -> list[int]:
        ids = []
        while end > base:
            piece = last[end]
            end -= len(piece)
            ids[:0] = self.piece_ids[piece]
        return ids

    def _word(self, text: str) -> bytes:
        """The ids of a word and the spaces before it, cut where no piece spans the boundary."""
        if not self.is_plain(text):
            joined = self.joined
            cuts = [0, *(i for i in range(1, len(text)) if text[i - 1:i + 1] not in joined), len(text)]
            if len(cuts) > 2:
                return b"".join(self.words[text[a:b]] for a, b in zip(cuts, cuts[1:]))
            if len(text) == 1:
                return array("I", self._piece_ids(text)).tobytes()
        return array("I", self.search(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers; an empty text has none."""
        return b"".join(map(self.words.__getitem__, _WORDS.findall(_SPACE + text.replace(" ", _SPACE)))) if text else b""

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.octets.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")[1:]


def encode(docs: DataFrame, model_path: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``ids`` and ``text_crc32`` of every row, from the whole ``text``.

    ``ids`` are little-endian unsigned 32-bit numbers, the same that the model's own
    library gives; ``text_crc32`` is the checksum of the text's UTF-8, to hold a decoded
    text against.  A null text has null ids, an empty one no ids.  Repeated rows each get
    a row; other columns are ignored, whatever their names.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = PieceCodec(model_path)
        for batch in batches:
            for part in _parts(batch):
                texts = part["text"]
                yield pd.DataFrame({
                    id_col: part[id_col], "ids": [None if t is None else codec.encode(t) for t in texts],
                    "text_crc32": pd.array([None if t is None else crc32(t.encode("utf-8", "replace"))
                                            for t in texts], dtype="Int64")})

    rows = docs.select(id_col, F.col("text").cast("string").alias("text"))
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInPandas(run, f"`{id_col}` {kind}, ids binary, text_crc32 long")


def decode(encoded: DataFrame, model_path: str, id_col: str = "doc_id") -> DataFrame:
    """``encoded`` with the ``text`` of its ``ids``; null ids give a null text.

    A ``▁`` in the original comes back as a space, which is all that the model keeps of it.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = PieceCodec(model_path)
        for batch in batches:
            for part in _parts(batch):
                yield part.assign(text=[None if ids is None else codec.decode(ids) for ids in part["ids"]])

    rows = encoded.select(id_col, "ids", "text_crc32")
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInPandas(run, f"`{id_col}` {kind}, ids binary, text_crc32 long, text string")


def _parts(batch: pd.DataFrame, rows: int = 1_000) -> Iterator[pd.DataFrame]:
    """A batch in smaller frames, so that results don't pile up beside the input."""
    return (batch.iloc[i:i + rows] for i in range(0, len(batch), rows))
