"""Working out repeated stretches of text once."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

# A token never spans the place before a space that is followed by another character.
WORD_START = re.compile(r"(?= \S)")
# Characters of text that are split at once, which bounds memory.
SLICE = 1 << 20


class Memo:
    """Results for recent words, worked out in batches when they are first seen.

    About ``limit`` words are remembered; beyond that only those of the latest texts are.
    """

    def __init__(self, work_out: Callable[[list[str]], Iterable], limit: int = 800_000):
        self.work_out, self.limit, self.known = work_out, limit, {}

    def results(self, texts: list[list[str]]) -> Iterator[Iterator]:
        """For each text, given as a list of words, the results of its words."""
        words = set().union(*texts)
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > self.limit:
            self.known = {w: self.known[w] for w in words if w in self.known}
        self.known.update(zip(new, self.work_out(new)))
        return (map(self.known.__getitem__, text) for text in texts)


def slices(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of about ``SLICE`` characters together; a longer text stands alone."""
    taken, size = [], 0
    for text in texts:
        if taken and size + len(text) > SLICE:
            yield taken
            taken, size = [], 0
        taken.append(text)
        size += len(text)
    if taken:
        yield taken
