"""Periodic runs against a search by trying every period. All texts are made up for the tests."""

import hashlib
import random

import numpy as np

from logtables.llm import repeats
from tests.llm.test_corpus_jobs import DOCUMENT


def brute_runs(words, least=12):
    found = set()
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for at, agrees in enumerate(same):
            if not agrees:
                length = at - start + period
                shorter = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
                if at > start and length >= max(least, 2 * period) and not shorter:
                    found.add((start, length, period))
                start = at + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def periodic_words(rng, size):
    words = [rng.randint(0, rng.choice([0, 1, 2, 9])) for _ in range(size)]
    for _ in range(rng.randint(0, 3)):
        start, period = rng.randrange(size), rng.randint(1, 9)
        for i in range(start + period, min(size, start + period * rng.randint(1, 6))):
            words[i] = words[i - period]
    return words


def test_longest_lyndon_words():
    rng = random.Random(5)
    for _ in range(500):
        word = [rng.randint(0, 3) for _ in range(rng.randint(0, 12))]
        longest = [
            max(end - at for end in range(at + 1, len(word) + 1) if all(word[at:end] < word[k:end] for k in range(at + 1, end)))
            for at in range(len(word))
        ]
        assert repeats.lyndon_lengths(word) == longest


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(6)
    for _ in range(1500):
        words = periodic_words(rng, rng.randint(1, 60))
        for least in (2, 5, 12):
            assert [tuple(run) for run in repeats.periodic_runs(np.array(words), least).tolist()] == brute_runs(words, least)


def test_very_long_texts():
    assert repeats.periodic_runs(np.zeros(300_000, np.int64)).tolist() == [[0, 300_000, 1]]
    assert repeats.periodic_runs(np.arange(300_000) % 70_000).tolist() == [[0, 300_000, 70_000]]


def test_digests_of_texts(spark):
    rng = random.Random(7)
    texts = [" ".join(f"w{n}" for n in periodic_words(rng, rng.randint(1, 70))) for _ in range(60)]
    texts += [None, "", " \n\t", "é " * 30, "Row\n" * 11, "a b  c\n" * 4, "x y " * 12]
    docs = spark.createDataFrame([(i, t, "runs", None, 0) for i, t in enumerate(texts)], DOCUMENT).withColumnRenamed("lang", "runs")
    for row in repeats.run_digests(docs).collect():
        words = [w.decode() for w in (texts[row.doc_id] or "").encode().split()]
        runs = brute_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *longest)
        assert row.exponent_milli == (1000 * longest[1] // longest[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in dropped).encode()).hexdigest()
    assert repeats.run_digests(docs.limit(0)).count() == 0
