"""Fuzzy scoring of free-text names against catalog names (vectorized Python UDF).

score(c, key) = 2M / (len(c) + len(key)), where M is the number of matched
characters: the longest common substring (ties: earliest in c, then in key),
then recursively the same on the parts left and right of it. This is
difflib's ratio with junk detection off. The best candidate has the highest
score, ties going to the greatest string.

No candidate can match more characters than it shares with the key, whatever
their order. Candidates are scored from the largest such bound down, until the
next bound is below the best score, which leaves a few of a large catalog.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Ship this module's code with the UDF, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def similarity(candidate: str, key: str) -> float:
    return SequenceMatcher(None, candidate, key, autojunk=False).ratio()


class Candidates:
    """Names to compare keys with, and how often each character occurs in each."""

    def __init__(self, names: Sequence[str]):
        self.names = names
        self.column = {c: k for k, c in enumerate(sorted(set("".join(names))))}
        self.sizes = np.array([len(n) for n in names], dtype=np.int64)
        self.counts = np.array([self._count(n) for n in names], dtype=np.int64).reshape(len(names), len(self.column))

    def _count(self, text: str) -> np.ndarray:
        return np.bincount([self.column[c] for c in text if c in self.column], minlength=len(self.column))

    def bounds(self, key: str) -> np.ndarray:
        """The most that each name can score against ``key``."""
        shared = np.minimum(self.counts, self._count(key)).sum(axis=1)
        sizes = self.sizes + len(key)
        return np.where(sizes > 0, 2.0 * shared / np.maximum(sizes, 1), 1.0)

    def best(self, key: str) -> tuple[str | None, float | None]:
        """The name most like ``key`` and its score; nulls without any name."""
        found = None
        bounds = self.bounds(key)
        for k in np.argsort(-bounds):
            if found is not None and bounds[k] < found[0]:
                break
            scored = (similarity(self.names[k], key), self.names[k])
            if found is None or scored > found:
                found = scored
        return (None, None) if found is None else (found[1], found[0])


def fuzzy_best(key: Column, candidates: Column) -> Column:
    """struct(best, score): the candidate most like ``key``, the greater name among equals; nulls without any."""
    def score(keys: pd.Series, lists: pd.Series) -> pd.DataFrame:
        known: dict[tuple[str, ...], Candidates] = {}
        found = []
        for key, names in zip(keys, lists):
            if not isinstance(key, str) or names is None:
                found.append((None, None))
                continue
            names = tuple(names)
            if names not in known:
                known[names] = Candidates(names)
            found.append(known[names].best(key))
        return pd.DataFrame(found, columns=["best", "score"])

    return F.pandas_udf(score, "best string, score double")(key, candidates)
