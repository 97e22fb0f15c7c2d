"""A dictionary of bounded size that computes what it lacks."""

from __future__ import annotations

from collections.abc import Callable


class Recent(dict):
    """What ``compute`` gives for the keys met lately.

    When it holds ``most`` keys it starts anew, and takes those it meets again
    from the ones before. Keys longer than ``longest`` aren't kept.
    """

    def __init__(self, compute: Callable, most: int, longest: int = 64):
        super().__init__()
        self.compute, self.most, self.longest, self.before = compute, most, longest, {}

    def __missing__(self, key):
        value = self.before.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.most:
            self.before = dict(self)
            self.clear()
        if len(key) <= self.longest:
            self[key] = value
        return value
