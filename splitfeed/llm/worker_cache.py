"""A bounded memory for values that a Python worker computes again and again."""

from __future__ import annotations

from collections.abc import Callable, Iterable


#: What this worker process keeps between tasks; one object at a time.
_KEPT: dict = {}


def keep_latest(key: object, make: Callable[[], object]) -> object:
    """The object that ``make`` builds for ``key``, kept in the worker process between tasks.

    An object kept under another key is let go first, so that a worker that served one operator
    does not hold its memory while it serves the next.
    """
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make()
    return _KEPT[key]


class WorkerCache:
    """Remembers computed values in two generations of at most ``size`` keys each.

    When the young generation is full it becomes the old one and the previous old one is
    dropped, so keys that keep coming back stay and memory never exceeds twice ``size`` keys.
    ``compute`` gets a list of missing keys and returns their values in the same order.
    """

    def __init__(self, compute: Callable[[list], Iterable], size: int = 300_000):
        self.compute, self.size = compute, size
        self.young: dict = {}
        self.old: dict = {}

    def get_all(self, keys: list) -> list:
        """The values of ``keys`` (distinct keys), computing those not remembered."""
        found = [self.young.get(k) for k in keys]
        missing = [k for k, v in zip(keys, found) if v is None]
        if missing:
            new = {k: self.old[k] for k in missing if k in self.old}
            unknown = [k for k in missing if k not in new]
            if unknown:
                new.update(zip(unknown, self.compute(unknown)))
            found = [new[k] if v is None else v for k, v in zip(keys, found)]
            if len(self.young) + len(new) > self.size:
                self.old, self.young = self.young, {}
            self.young.update(new)
        return found
