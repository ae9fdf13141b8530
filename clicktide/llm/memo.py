"""A bounded store of results per word, kept by a Python worker between tasks."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """memo[key] is make(key), computed once while it stays stored.

    A full store is emptied and refills with the words in use, so memory stays
    bounded; long keys are computed each time.
    """

    def __init__(self, make: Callable, limit: int = 1_000_000, longest: int = 64):
        super().__init__()
        self.make, self.limit, self.longest = make, limit, longest

    def __missing__(self, key):
        value = self.make(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value
