"""Remember what was worked out for words, within bounded memory."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

#: Rough size of an entry beside its key and result.
ENTRY_BYTES = 200


class Remembered(dict):
    """Results of ``work_out`` by word.

    Words and results take at most about ``most_bytes``.  When half of that is new since the last
    turn-over, what was not used since then is forgotten, so what is frequent stays.  Words longer than
    ``longest`` are never kept.
    """

    def __init__(self, work_out: Callable[[str], Any], most_bytes: int = 64 << 20, longest: int = 64):
        super().__init__()
        self.work_out = work_out
        self.most_bytes = most_bytes
        self.longest = longest
        self.older: dict[str, Any] = {}
        self.held = 0

    def __missing__(self, key: str) -> Any:
        if len(key) > self.longest:
            return self.work_out(key)
        found = self.older.get(key)
        if found is None:
            found = self.work_out(key)
        if 2 * self.held >= self.most_bytes:
            self.older = dict(self)
            self.clear()
            self.held = 0
        self[key] = found
        self.held += ENTRY_BYTES + 2 * len(key) + (len(found) if hasattr(found, "__len__") else 0)
        return found
