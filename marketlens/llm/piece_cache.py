"""A bounded memory for what pieces of text were turned into."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any


class PieceMemory(dict):
    """Values of pieces that were computed before.

    Only short pieces are kept.  When ``capacity`` is reached the entries become
    the old generation, from which pieces that still occur are taken back, so at
    most twice ``capacity`` entries exist.
    """

    def __init__(self, capacity: int = 300_000, longest: int = 64):
        super().__init__()
        self.capacity, self.longest = capacity, longest
        self.old: dict[str, Any] = {}

    def remember(self, piece: str, value: Any) -> None:
        if len(piece) <= self.longest:
            if len(self) >= self.capacity:
                self.old = dict(self)
                self.clear()
            self[piece] = value

    def values_of(self, pieces: Iterable[str], compute: Callable[[list[str]], Iterable[Any]]) -> dict[str, Any]:
        """The value of every piece; ``compute`` makes all that are not remembered at once."""
        found = {piece: self.get(piece) for piece in pieces}
        absent = [piece for piece, value in found.items() if value is None]
        found.update((piece, self.old.get(piece)) for piece in absent)
        new = [piece for piece in absent if found[piece] is None]
        found.update(zip(new, compute(new), strict=True))
        for piece in absent:
            self.remember(piece, found[piece])
        return found


class PieceCache(PieceMemory):
    """``cache[piece]`` computes the value of a piece once and remembers it."""

    def __init__(self, compute: Callable[[str], Any], capacity: int = 300_000, longest: int = 64):
        super().__init__(capacity, longest)
        self.compute = compute

    def __missing__(self, piece: str) -> Any:
        value = self.old.get(piece)
        if value is None:
            value = self.compute(piece)
        self.remember(piece, value)
        return value
