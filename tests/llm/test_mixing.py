"""Mixtures against targets worked out in plain Python. All texts are made up for the tests."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from logtables.llm import mixing
from tests.llm.test_corpus_jobs import DOCUMENT, stored


def brute_targets(sizes, weights, epochs=3):
    """Clamp and share out again until no source is above its limit."""
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(epochs * sizes[s] for s in full)
        weight = sum(weights[s] for s in sizes if s not in full)
        targets = {s: Fraction(epochs * sizes[s]) if s in full else Fraction(left * weights[s], weight) for s in sizes}
        above = {s for s in sizes if targets[s] > epochs * sizes[s]}
        if not above:
            return targets
        full |= above


def corpus(rng):
    rows = []
    for source, documents in [("b", 40), ("a", 3), (None, 9), ("é", 1), ("Z", 5), ("c", 25), ("empty", 2)]:
        for _ in range(documents):
            size = 0 if source == "empty" else rng.choice([0, 1, 7, 300])
            rows.append((len(rows), " \n".join(["word"] * size) if size else rng.choice([None, " "]), None, source, 0))
    return rows + [(500, "copy of a text", None, "a", 0)] * 4


def test_sources_meet_their_targets(spark, scratch):
    rows = corpus(random.Random(2))
    tables = stored(spark.createDataFrame(rows, DOCUMENT).repartition(4), scratch)
    got = mixing.document_shares(spark, tables).collect()
    sizes, taken = Counter({r[3]: 0 for r in rows}), defaultdict(int)
    source_of = {r[0]: r[3] for r in rows}
    for r in rows:
        sizes[r[3]] += len((r[1] or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = brute_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    assert len(got) == len(rows)
    for r in got:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(float(targets[source]))
        assert 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 4 for s in sizes)
    assert sorted(map(tuple, mixing.document_shares(spark, tables).collect())) == sorted(map(tuple, got))


def test_texts_are_repeated_whole_and_one_in_part(spark):
    rows = [(i, f"{i} one\ttwo  three\n", None, "big" if i else "small", i) for i in range(11)]
    docs = spark.createDataFrame(rows, DOCUMENT).withColumnRenamed("n_chars", "taken_from")
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    texts = mixing.repeated_texts(mixing.mix(mixing.sized(docs, docs.columns), weights)).collect()
    assert sum(len(r.text.split()) for r in texts) == 44
    assert [r.text for r in texts if r.source == "small"] == [rows[0][1]] * 3
    assert all(rows[r.doc_id][1].startswith(r.text) for r in texts)


def test_empty_tables_and_sources_without_weight(spark):
    docs = spark.createDataFrame([(0, "a b", None, "x", 0), (1, None, None, None, 0)], DOCUMENT)
    weights = spark.createDataFrame([("y", 1.0)], "source string, weight double")
    assert {r.taken for r in mixing.mix(mixing.sized(docs, ["doc_id"]), weights).collect()} == {0}
    assert mixing.mix(mixing.sized(docs.limit(0), ["doc_id"]), weights).count() == 0
