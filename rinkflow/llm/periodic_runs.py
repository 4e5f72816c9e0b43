"""Finds passages that repeat themselves over and over inside one text.

A run is a stretch of consecutive words with a smallest period ``q`` (words
``q`` apart are equal) that goes on for several periods and cannot be made
longer.  Words of a run that are ``q`` apart agree over at least a certain
number of consecutive places, so two occurrences of one word n-gram of that
length, ``q`` words apart, give every run away.  Each such pair is extended
in both directions along its lag.

Lags up to the n-gram's length are searched with it, twice as long lags with
an n-gram twice as long, and so on.  An n-gram that is no shorter than the
period cannot occur between two occurrences one period apart, so neighbouring
occurrences are enough: a word repeated n times gives n pairs, not n squared.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkflow.llm.columns import with_text_columns


class Run(NamedTuple):
    """``length`` words from word ``start`` on, of which those ``period`` apart are equal."""
    start: int
    length: int
    period: int


def _agreement(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest range of places around ``at`` whose words equal those ``lag`` further on."""
    end, step = at, 64
    while end + lag < len(words):
        later = words[end + lag:end + lag + step]
        differ = np.flatnonzero(words[end:end + len(later)] != later)
        if len(differ):
            end += int(differ[0])
            break
        end, step = end + len(later), step * 2
    start, step = at, 64
    while start:
        earlier = words[max(0, start - step):start]
        differ = np.flatnonzero(earlier != words[start + lag - len(earlier):start + lag])
        if len(differ):
            start -= len(earlier) - 1 - int(differ[-1])
            break
        start, step = start - len(earlier), step * 2
    return start, end


def find_runs(words: np.ndarray, min_words: int = 24, min_periods: int = 3) -> list[Run]:
    """All runs of a text, by start, then period.

    ``words`` has one number per word, equal for equal words and below the number of words.  A run has at least ``min_words`` words and ``min_periods`` periods (three or more).
    """
    if min_periods < 3:
        raise ValueError("a run has at least three periods")
    size = len(words)
    # Fewest places at which a run agrees with itself one period later.
    gram = min(max(min_words - q, (min_periods - 1) * q) for q in range(1, min_words + 1))
    # classes[i] numbers the n-gram of `covered` words at i; equal n-grams share their number.
    classes, covered, smallest_lag = words.astype(np.int64), 1, 1
    runs: list[Run] = []
    while size >= max(min_words, min_periods * smallest_lag) and gram < size:
        while covered < gram:
            step = min(covered, gram - covered)
            distinct, classes = np.unique(classes[:-step] * size + classes[step:], return_inverse=True)
            covered += step
            if len(distinct) == len(classes):
                return sorted(runs, key=lambda run: (run.start, run.period))
        order = np.argsort(classes, kind="stable")
        lags = np.diff(order)
        near = np.flatnonzero((np.diff(classes[order]) == 0) & (lags >= smallest_lag) & (lags <= gram))
        starts, lags = order[near], lags[near]
        by_start = np.argsort(starts)
        # Per lag, the end of the places already compared.
        furthest: dict[int, int] = {}
        for at, lag in zip(starts[by_start].tolist(), lags[by_start].tolist()):
            if at >= furthest.get(lag, 0):
                start, end = _agreement(words, at, lag)
                furthest[lag] = end
                if end + lag - start >= max(min_words, min_periods * lag):
                    runs.append(Run(start, end + lag - start, lag))
        smallest_lag, gram = gram + 1, gram * 2
    return sorted(runs, key=lambda run: (run.start, run.period))


def periodic_runs(docs: DataFrame, text: str = "text", min_words: int = 24, min_periods: int = 3) -> DataFrame:
    """Add each text's runs, and the text with every run cut down to its first period.

    Words are what lies between ASCII white space.  ``runs`` is an array of
    ``start``, ``length`` and ``period`` in words, by start, then period;
    ``collapsed`` has the remaining words, joined by single spaces.  A null
    text counts as empty; texts without words have no runs and an empty
    ``collapsed``.  Columns that already have these names are replaced; all
    rows stay, repeated ones too.
    """
    def search(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list[pa.Array]:
        whole, edges = data.tobytes(), offsets.tolist()
        found, ends, collapsed = [], [0], []
        for begin, end in zip(edges, edges[1:]):
            words = whole[begin:end].split()
            numbers: dict[bytes, int] = {}
            runs = []
            if len(words) >= min_words:
                runs = find_runs(np.array(list(map(numbers.setdefault, words, count())), np.int64), min_words, min_periods)
            if runs:
                kept = np.ones(len(words), bool)
                for run in runs:
                    kept[run.start + run.period:run.start + run.length] = False
                words = [words[i] for i in np.flatnonzero(kept).tolist()]
            found += runs
            ends.append(len(found))
            collapsed.append(b" ".join(words))
        columns = np.array(found, np.int64).reshape(-1, 3).T
        structs = pa.StructArray.from_arrays([pa.array(c) for c in columns], list(Run._fields))
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs), pa.array(collapsed, pa.binary()).cast(pa.string())]

    return with_text_columns(docs, text, "runs array<struct<start: long, length: long, period: long>>, collapsed string", search)


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, compared exactly; ties go to the smallest start, then period. Null without runs."""
    def order(a: Column, b: Column) -> Column:
        periods = b["length"] * a["period"] - a["length"] * b["period"]
        return F.when(periods != 0, F.signum(periods)).when(a["start"] != b["start"], F.signum(a["start"] - b["start"])) \
            .otherwise(F.signum(a["period"] - b["period"])).cast("int")
    return F.get(F.array_sort(runs, order), 0)
