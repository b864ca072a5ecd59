"""Passages that repeat one phrase over and over: found as runs of words and cut back to one phrase.

A run is a maximal stretch of words with a smallest period q, such as "buy now buy now buy now". Runs are
found through Lyndon words. The first phase of Baier's suffix sorting groups all suffixes by their longest
Lyndon prefix, once under an order of the words and once under the reverse order. Under one of the two,
every whole period of a run starts with the same Lyndon word, so equal neighbours in one group are the roots
of a run, and comparing words a period apart extends them to its ends.

A word of a run with at least k periods occurs at least k times in it. Texts are therefore first cut at words
that are rarer than that, again within each part, which leaves little of ordinary prose to group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from radarlake.llm.batches import RollingHash, mixed, text_pieces, word_runs
from radarlake.llm.text import unused_name

MIN_PERIODS = 4
MIN_WORDS = 6
# Passes that cut texts at rare words. More passes leave less to group, with the same runs.
CUTTING_PASSES = 6
RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def lyndon_groups(letters: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each position a group and the length of the longest Lyndon word that starts there. Positions
    share a group if and only if these words are equal. letters: numbers from 0 on, without gaps."""
    n, groups = len(letters), max(letters) + 1
    # Positions count from 1; 0 and n + 1 close the list of positions whose group is still to come.
    left, right = list(range(-1, n + 1)), list(range(1, n + 3))
    group, length = [-1, *letters], [1] * groups
    members: list[list[int]] = [[] for _ in range(groups)]
    for i, letter in enumerate(letters, 1):
        members[letter].append(i)
    lower, upper = list(range(-1, groups - 1)), list(range(1, groups + 1))
    current = groups - 1
    while current >= 0:  # from the greatest group down
        followed: dict[int, int] = {}
        for i in members[current]:
            if group[i] == current:
                before, after = left[i], right[i]
                right[before], left[after] = after, before
                if before:
                    followed[before] = followed.get(before, 0) + 1
        # The nearest position before i with a lesser suffix continues with the word of i. Of equal words,
        # those continued more often are greater.
        fresh: dict[tuple[int, int], int] = {}
        for i, times in sorted(followed.items(), key=lambda item: -item[1]):
            old = group[i]
            new = fresh.get((old, times))
            if new is None:
                new = fresh[old, times] = len(length)
                length.append(length[old] + times * length[current])
                members.append([])
                lower.append(old)
                upper.append(upper[old])
                lower[upper[old]], upper[old] = new, new
            group[i] = new
            members[new].append(i)
        current = lower[current]
    found = np.array(group[1:])
    return found, np.array(length)[found]


def word_runs_of(letters: list[int], min_periods: int, min_words: int) -> set[tuple[int, int, int]]:
    """(start, length, period) of every run with at least min_periods periods and min_words words.

    min_periods is 3 or more: only then does a run hold two whole roots side by side, wherever it begins."""
    n, found = len(letters), set()
    at, top = np.arange(n), max(letters)
    for order in (letters, [top - letter for letter in letters]):
        group, length = lyndon_groups(order)
        again = (at + length < n) & (group[np.minimum(at + length, n - 1)] == group)
        first = again & ~((at >= length) & (group[np.maximum(at - length, 0)] == group))
        for i in np.flatnonzero(first).tolist():
            period = int(length[i])
            start, end = i, i + 2 * period
            while start and letters[start - 1] == letters[start - 1 + period]:
                start -= 1
            while end < n and letters[end] == letters[end - period]:
                end += 1
            if end - start >= max(min_words, min_periods * period):
                found.add((start, end - start, period))
    return found


def recurring_parts(word: np.ndarray, part: np.ndarray, times: int, least: int) -> list[tuple[int, int]]:
    """(start, end) of stretches that together hold every run of `times` periods: the words of each part cut at
    those with fewer than `times` occurrences in it, and cut again a few times."""
    at = np.arange(len(word))
    for _ in range(CUTTING_PASSES):
        _, kind, count = np.unique(mixed(word[at]) + mixed(part.astype(np.uint64)), return_inverse=True, return_counts=True)
        often = count[kind] >= times
        at, part = at[often], part[often]
        if not len(at):
            return []
        edge = np.r_[True, (np.diff(at) > 1) | (np.diff(part) != 0)]
        part = np.cumsum(edge)
        long = np.bincount(part)[part] >= least
        at, part = at[long], part[long]
        if not len(at) or (often.all() and long.all()):
            break
    edge = np.flatnonzero(np.r_[True, np.diff(part) != 0, True]) if len(at) else np.zeros(1, np.int64)
    return [(int(at[a]), int(at[b - 1]) + 1) for a, b in zip(edge[:-1], edge[1:], strict=True)]


def collapse_runs(docs: DataFrame, min_periods: int = MIN_PERIODS, min_words: int = MIN_WORDS,
                  name: str = "runs") -> DataFrame:
    """docs with every run in `text` cut back to its first period, and one more column: the runs found.

    A run has at least min_periods periods (3 or more) and min_words words. The words that stay are joined by one
    space; a word is dropped if any run covers it after that run's first period. `runs` lists (start, length,
    period) in words of the original text, by start and then period. Null, empty and blank texts become empty
    and have no runs. Repeated rows and extra columns stay, an empty table stays empty, and a text of any length
    is worked through as a whole."""
    if min_periods < 3:
        raise ValueError("min_periods has to be 3 or more")
    name, columns = unused_name(docs, name), docs.columns

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RollingHash()
        for batch in batches:
            for rows, data, starts in text_pieces(batch.column("text")):
                start, end, row = word_runs(data, starts)
                first_word = np.searchsorted(row, np.arange(len(starts)))
                runs, change = [], np.zeros(len(start) + 1, np.int64)
                word = hasher.of(hasher.sums(data), start, end) if len(start) else np.zeros(0, np.uint64)
                for a, b in recurring_parts(word, row, min_periods, min_words):
                    numbers: dict[bytes, int] = {}
                    text = data[start[a]:end[b - 1]].tobytes()
                    ends = zip((start[a:b] - start[a]).tolist(), (end[a:b] - start[a]).tolist(), strict=True)
                    letters = [numbers.setdefault(text[i:j], len(numbers)) for i, j in ends]
                    for at, length, period in word_runs_of(letters, min_periods, min_words):
                        change[a + at + period] += 1
                        change[a + at + length] -= 1
                        runs.append((int(row[a]), a + at - int(first_word[row[a]]), period, length))
                stays = np.cumsum(change[:-1]) == 0
                start, end, row = start[stays], end[stays], row[stays]
                # The byte before a word separates it from the word before it.
                apart = np.r_[False, row[1:] == row[:-1]] if len(row) else np.zeros(0, bool)
                cover = np.bincount(start - apart, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
                inside = np.cumsum(cover[:-1]) > 0
                text = data.copy()
                text[start[apart] - 1] = 32
                ends = np.r_[0, np.cumsum(inside)][starts].astype(np.int32)
                texts = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(ends), pa.py_buffer(text[inside]))
                table = np.array(sorted(runs), np.int64).reshape(-1, 4)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(table[:, 0], np.arange(len(starts))).astype(np.int32)),
                    pa.StructArray.from_arrays([pa.array(table[:, i]) for i in (1, 3, 2)], RUN.names))
                # Column by column, since the texts changed.
                yield pa.RecordBatch.from_arrays([texts if c == "text" else batch.column(c)[rows] for c in columns]
                                                 + [lists], [*columns, name])

    return docs.mapInArrow(collapsed, T.StructType([*docs.schema, T.StructField(name, T.ArrayType(RUN))]))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document of docs (doc_id, text): number of runs, the longest one, and digests of all runs and of the
    collapsed text. Of equally long runs the first one counts, then the one with the shorter period."""
    found = collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.col3")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.col3")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
