"""Periodic runs of words: stretches in which a group of words repeats over and over.

Every run has a Lyndon root: a word group that is the longest Lyndon word at its
start, under an order of the words or under the reverse order. Grouping suffixes
as in the first phase of Baier's suffix sorting gives these longest Lyndon words
at all positions directly. Each is then extended to both sides as far as words one
period apart agree, and is a run if at least two periods long.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.llm.corpus import corpus_table, small_batches

#: Runs are at least this long, in words, and at least twice their period.
MIN_WORDS = 12


def lyndon_lengths(letters: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each position.

    Suffixes start in one group per letter. Groups are taken from the highest
    down. Each suffix of the current group adds the group's word to the nearest
    earlier suffix that is still in a lower group; suffixes of one group that
    received the word equally often move into a new group just above their old
    one, the more often the higher.
    """
    size = len(letters)
    alphabet = {letter: number for number, letter in enumerate(sorted(set(letters)), 1)}
    group = [alphabet[letter] for letter in letters]
    members: list[list[int]] = [[] for _ in range(len(alphabet) + 2)]
    for position, number in enumerate(group):
        members[number].append(position)
    lengths = [1] * len(members)
    # Group 0 ends the chain of groups below, the last one the chain above.
    below, above = [0, *range(len(members) - 1)], [*range(1, len(members)), 0]
    # Positions not yet taken, chained to both sides; position -1 stands before the first.
    left, right = list(range(-1, size)), [*range(1, size + 1), 0]
    current = len(members) - 2
    while current:
        receivers = []
        for position in members[current]:
            if group[position] == current:
                before, after = left[position], right[position]
                right[before], left[after] = after, before
                receivers.append(before)
        moved: dict[tuple[int, int], list[int]] = {}
        for receiver, words in groupby(receivers):
            if receiver >= 0:
                moved.setdefault((sum(1 for _ in words), group[receiver]), []).append(receiver)
        for times, old in sorted(moved, reverse=True):
            new, higher = len(members), above[old]
            receivers = moved[times, old]
            members.append(receivers)
            lengths.append(lengths[old] + times * lengths[current])
            below.append(old)
            above.append(higher)
            above[old] = below[higher] = new
            for receiver in receivers:
                group[receiver] = new
        current = below[current]
    return [lengths[number] for number in group]


def repeated_blocks(words: np.ndarray) -> list[np.ndarray]:
    """Numbers of the blocks of 1, 2, 4, ... words at each position, equal for equal blocks, as long as blocks repeat."""
    levels = [words]
    while len(levels[-1]) > (width := 1 << (len(levels) - 1)):
        shorter = levels[-1]
        pairs = shorter[:-width] * (int(shorter.max()) + 1) + shorter[width:]
        distinct, numbers = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(pairs):
            break
        levels.append(numbers)
    return levels


def agreement(levels: list[np.ndarray], first: np.ndarray, second: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from two positions on, to the right (``step`` 1) or to the left (-1)."""
    agreed = np.zeros(len(first), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        blocks, width = levels[level], 1 << level
        shift = agreed if step > 0 else -agreed - width + 1
        a, b = first + shift, second + shift
        inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) < len(blocks))
        agreed += width * (inside & (blocks[np.where(inside, a, 0)] == blocks[np.where(inside, b, 0)]))
    return agreed


def stretches(levels: list[np.ndarray], least: int) -> list[tuple[int, int]]:
    """Stretches (start, end) outside of which no run can lie.

    Each word of a run of ``least`` words lies in a block of up to half as many words that the text repeats.
    """
    level = (least // 2).bit_length() - 1
    if level < 1:
        return [(0, len(levels[0]))]
    if level >= len(levels):
        return []
    blocks = levels[level]
    again = np.flatnonzero(np.bincount(blocks)[blocks] > 1)
    edges = np.zeros(len(levels[0]) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + (1 << level), -1)
    covered = np.diff((np.cumsum(edges) > 0).astype(np.int8), prepend=0)
    bounds = zip(np.flatnonzero(covered == 1).tolist(), np.flatnonzero(covered == -1).tolist())
    return [(start, end) for start, end in bounds if end - start >= least]


def periodic_runs(words: np.ndarray, least: int = MIN_WORDS) -> np.ndarray:
    """All runs of numbered words as rows (start, length, period), by start and then period."""
    if len(words) < least:
        return np.empty((0, 3), np.int64)
    levels = repeated_blocks(words)
    roots = [np.empty((2, 0), np.int64)]
    for start, end in stretches(levels, least):
        positions = np.arange(start, end)
        part = words[start:end]
        roots += [np.stack([positions, lyndon_lengths(order.tolist())]) for order in (part, -part)]
    position, period = np.concatenate(roots, axis=1)
    back = agreement(levels, position - 1, position + period - 1, -1)
    length = back + period + agreement(levels, position, position + period, 1)
    runs = np.stack([position - back, length, period], axis=1)
    # Of runs with the same start the longer one also has the longer period.
    return np.unique(runs[length >= np.maximum(least, 2 * period)], axis=0)


def without_repetitions(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that are left when each run keeps its first period only."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [word for word, inside in zip(words, np.cumsum(edges).tolist()) if not inside] if len(runs) else words


def runs_and_rest(text: str | Column, least: int = MIN_WORDS) -> Column:
    """A struct for each text: ``runs`` (start, length and period in words) and ``collapsed``.

    Words are what stands between blanks, tabs and line ends. ``collapsed`` has one blank
    between words and only the first period of each run. Null texts are like empty ones.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf("runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    def found(texts: pa.Array) -> pa.Array:
        ends, runs, collapsed = [0], [np.empty((0, 3), np.int64)], []
        for text in texts:
            words = (text.as_py() or b"").split()
            numbers: dict[bytes, int] = {}
            of_text = periodic_runs(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)), least)
            runs.append(of_text)
            ends.append(ends[-1] + len(of_text))
            collapsed.append(b" ".join(without_repetitions(words, of_text)))
        values = pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(runs).T], fields=list(run))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
        return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return found((F.col(text) if isinstance(text, str) else text).cast("binary"))


def run_digests(documents: DataFrame, least: int = MIN_WORDS) -> DataFrame:
    """The runs of each text in short: their number, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the least period; without a run its four columns are null.
    """
    small_batches(documents.sparkSession)
    found = documents.select("doc_id", runs_and_rest("text", least).alias("found")).select("doc_id", "found.runs", "found.collapsed")
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run.length.alias("length"), (-run.start).alias("start"), (-run.period).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return found.select(
        "doc_id", "collapsed", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.array_join(lines, "").alias("lines")
    ).select(
        "doc_id",
        "n_runs",
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length DIV -longest.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periodic runs of every stored document, see ``run_digests``."""
    return run_digests(corpus_table(spark, tables_dir, "documents"))
