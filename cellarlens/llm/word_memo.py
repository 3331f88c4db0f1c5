"""Values computed once per distinct word, for tasks that run over whole texts."""

from __future__ import annotations

from collections.abc import Callable


class WordMemo(dict):
    """Maps a word to ``compute(word)``, remembering recent and frequent words.

    Holds at most two generations of ``limit`` words: when the young one is full it
    becomes the old one, and words that are still in use move over on their next
    look-up.  Words longer than ``longest`` are computed each time and never stored,
    so memory stays bounded whatever the texts hold.
    """

    def __init__(self, compute: Callable[[str], object] | None = None, limit: int = 150_000, longest: int = 64):
        super().__init__()
        if compute:  # a subclass may define it as a method instead
            self.compute = compute
        self.limit, self.longest = limit, longest
        self.old: dict = {}

    def __missing__(self, word: str):
        value = self.old.get(word)
        if value is None:
            value = self.compute(word)
        if len(word) <= self.longest:
            self.keep(word, value)
        return value

    def keep(self, word: str, value) -> None:
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        self[word] = value
