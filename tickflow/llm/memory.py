"""A bounded memory for values of words, which recur within a task and across tasks."""

from __future__ import annotations

from collections.abc import Callable


class Memory(dict):
    """Computes a value when it is first asked for and keeps at most twice ``size`` of them.

    When ``size`` new ones are held, the older half is forgotten but for those
    still asked for. Keys longer than ``longest`` are computed anew each time.
    """

    def __init__(self, compute: Callable, size: int, longest: int = 64):
        self.compute, self.size, self.longest, self.older = compute, size, longest, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value
