"""A bounded memory of what was computed for each word."""

from __future__ import annotations


class Remembered(dict):
    """A dict that computes missing entries and holds at most 2 * `limit` of them.

    When `limit` new entries have come, the older half is dropped, except for
    what has been asked for again: frequent words stay. Words of more than
    `longest` characters are computed each time, which bounds the memory.
    """

    limit, longest = 400_000, 100

    def __init__(self):
        super().__init__()
        self.older: dict = {}

    def compute(self, word):
        raise NotImplementedError

    def __missing__(self, word):
        if len(word) > self.longest:
            return self.compute(word)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
        self[word] = value
        return value
