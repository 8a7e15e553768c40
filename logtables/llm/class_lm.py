"""A class-based n-gram language model over word classes found by exchange clustering.

Words are counted over all training texts. The very frequent ones are sorted
into classes by moving one at a time to the class that raises the likelihood of
the class bigrams most (Brown clustering by exchange). From these seeds, every
word that occurs at least ``MIN_COUNT`` times gets a class: Spark counts which
classes each word follows, and all words move at once, in rounds, to the class
whose words follow the same ones; no round lowers the likelihood. Only rarer
words fall into classes by their shape. A text's probability is the product of
class transitions and of each word's share of its class.

The most frequent words, at most ``FREQUENT``, go to every task. Any other word
has less than one in ``FREQUENT`` of all tokens, so looking the others up by a
join meets no hot key; as the word before another, it counts by its shape.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.llm.corpus import corpus_table, fold, written

FREQUENT = 150_000
#: Words sorted one at a time, from which the classes of all others start.
SEEDS = 600
CLASSES = 64
#: Words that occur less often have too few contexts for a class of their own choice.
MIN_COUNT = 10
#: Rounds in which all words move at once.
ROUNDS = 4
#: Added to each rare word's count within its shape, and to each class transition.
WORD_PRIOR = 0.3
MOVE_PRIOR = 0.5
#: The end of a text, which no word can equal.
END = b"\n"
SHAPES = 64
#: All classes: learned ones, then one for each shape of rare words.
GROUPS = CLASSES + SHAPES
#: Counts of words that a task holds before it adds them up and passes them on.
HELD_WORDS = 1_000_000
#: Bytes of texts that a task looks through together.
HELD_BYTES = 4 << 20
#: Counts of frequent words looked through at a time before they are sent.
SENT_COUNTS = 1 << 22


def tokens(text: str | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased, and one end."""
    return [*(text or "").encode().lower().split(), END]


def shape(word: bytes) -> int:
    """A coarse class of words too rare to be clustered one by one, from their last two bytes and length."""
    return (word[-1] * 7 + (word[-2] if len(word) > 1 else 0) * 3 + min(len(word), 12) // 4) % SHAPES


def shapes(words: pa.Array) -> np.ndarray:
    """The ``shape`` of each word of a column without empty words."""
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]
    data, sizes = np.frombuffer(words.buffers()[2], np.uint8).astype(np.int64), np.diff(ends)
    return (data[ends[1:] - 1] * 7 + np.where(sizes > 1, data[ends[1:] - 2], 0) * 3 + np.minimum(sizes, 12) // 4) % SHAPES


def coded(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Distinct words of some texts, END first, and the numbers of all ``tokens`` in a row, with an END before them.

    So each text's first word follows an END, be it that of the text before.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    found = lists.flatten().dictionary_encode()
    words = pa.concat_arrays([pa.array([END], pa.binary()), found.dictionary.cast(pa.binary())])
    numbers = np.insert(found.indices.to_numpy() + 1, lists.offsets.to_numpy(), 0)
    # White space at either end of a text leaves an empty word there.
    if (empty := pc.index(words, b"").as_py()) >= 0:
        numbers = numbers[numbers != empty]
        numbers -= numbers > empty
        words = pa.concat_arrays([words[:empty], words[empty + 1 :]])
    return words, numbers


def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """The texts of several batches at a time, so that words which they share are looked up once."""
    held, size = [], 0
    for batch in batches:
        held.append(batch.column(0))
        size += held[-1].nbytes
        if size >= HELD_BYTES:
            yield pa.concat_arrays(held)
            held, size = [], 0
    if held:
        yield pa.concat_arrays(held)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def passed_on() -> list[pa.RecordBatch]:
        summed = pa.Table.from_batches(held).group_by("word", use_threads=False).aggregate([("n", "sum")])
        return summed.select(["word", "n_sum"]).rename_columns(["word", "n"]).to_batches()

    for texts in together(batches):
        words, numbers = coded(texts)
        held.append(pa.RecordBatch.from_arrays([words, pa.array(np.bincount(numbers[1:], minlength=len(words)))], ["word", "n"]))
        size += len(words)
        if size > HELD_WORDS:
            yield from passed_on()
            held, size = [], 0
    if held:
        yield from passed_on()


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts (one column); every distinct word is counted."""
    return texts.mapInArrow(count_words, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def symbols_of(words: pa.Array, known: pa.Array) -> np.ndarray:
    """Numbers of words: their place among the known ones, and for all others their shape's, counted from there on."""
    found = pc.fill_null(pc.index_in(words, value_set=known), -1).to_numpy()
    return np.where(found < 0, len(known) + shapes(words), found)


def symbol_pairs(texts: DataFrame, symbols: list[bytes], size: int) -> np.ndarray:
    """How often each symbol follows another over all texts; the end of a text stands before its first word."""
    known = pa.array(symbols, pa.binary())

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size * size, np.int64)
        for part in together(batches):
            words, numbers = coded(part)
            found = symbols_of(words, known)[numbers]
            counts += np.bincount(found[:-1] * size + found[1:], minlength=size * size)
        pairs = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int32)), pa.array(counts[pairs])], ["pair", "n"])

    summed = texts.mapInArrow(count_pairs, "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size * size)
    counts[summed["pair"].to_numpy()] = summed["n"].to_numpy()
    return counts.reshape(size, size)


def exchange_classes(pairs: np.ndarray, classes: int, sweeps: int = 8) -> np.ndarray:
    """Class of each symbol, by moving symbols between classes while the class bigrams become more likely."""

    def gain(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    size = len(pairs)
    order = np.argsort(-pairs.sum(1), kind="stable")
    of = np.empty(size, np.int64)
    of[order] = np.arange(size) % classes
    member = np.eye(classes)[of]
    table = member.T @ pairs @ member
    left, right = table.sum(1), table.sum(0)
    for _ in range(sweeps):
        moved = False
        for w in order:
            after = np.bincount(of, pairs[w], classes)
            before = np.bincount(of, pairs[:, w], classes)
            own, was = pairs[w, w], of[w]
            after[was] -= own
            before[was] -= own
            table[was] -= after
            table[:, was] -= before
            table[was, was] -= own
            out, into = after.sum() + own, before.sum() + own
            left[was] -= out
            right[was] -= into
            rows, columns = gain(table + after) - gain(table), gain(table.T + before) - gain(table.T)
            at = np.arange(classes)
            better = rows.sum(1) - rows[at, at] + columns.sum(1) - columns[at, at]
            better += gain(table[at, at] + after + before + own) - gain(table[at, at])
            better -= gain(left + out) - gain(left) + gain(right + into) - gain(right)
            best = int(better.argmax())
            if better[best] <= better[was] + 1e-6:
                best = was
            moved |= best != was
            of[w] = best
            table[best] += after
            table[:, best] += before
            table[best, best] += own
            left[best] += out
            right[best] += into
        if not moved:
            break
    return of


def groups_before(frequent: list[bytes], classes: dict[bytes, int]) -> np.ndarray:
    """What each frequent word, and after them each shape, counts as before another word."""
    return np.array([*(classes.get(w, CLASSES + shape(w)) for w in frequent), *range(CLASSES, GROUPS)], np.int64)


def word_contexts(texts: DataFrame, frequent: list[bytes], classes: dict[bytes, int], rare: bool = True) -> DataFrame:
    """(word, n, contexts): how often each word occurs, and after which classes; without ``rare``, frequent words only.

    Tasks add up the frequent words over all their texts, so each sends at most one row for a word and class.
    """
    known = texts.sparkSession.sparkContext.broadcast((frequent, groups_before(frequent, classes)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, groups = known.value
        names, counts = pa.array(frequent, pa.binary()), np.zeros(len(frequent) * GROUPS, np.int32)

        def passed_on(words: pa.Array, before: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([words, pa.array(before, pa.int32()), pa.array(n, pa.int64())], ["word", "before", "n"])

        for part in together(batches):
            words, numbers = coded(part)
            found = symbols_of(words, names)[numbers]
            before, rows = groups[found[:-1]], found[1:]
            common = rows < len(frequent)
            np.add.at(counts, (rows * GROUPS + before)[common], 1)
            if rare:
                pairs, n = np.unique((numbers[1:] * GROUPS + before)[~common], return_counts=True)
                yield passed_on(words.take(pa.array(pairs // GROUPS)), pairs % GROUPS, n)
        for start in range(0, len(counts), SENT_COUNTS):
            at = start + np.flatnonzero(counts[start : start + SENT_COUNTS])
            yield passed_on(names.take(pa.array(at // GROUPS)), at % GROUPS, counts[at])

    rows = texts.mapInArrow(count, "word binary, before int, n bigint").repartition("word")
    pairs = rows.groupBy("word", "before").agg(F.sum("n").alias("n"))
    return pairs.groupBy("word").agg(F.sum("n").alias("n"), F.collect_list(F.struct("before", "n")).alias("contexts"))


def in_bulk(words: pa.Array) -> list[bytes]:
    """The words of a column; converted together, which takes a fraction of the time of one by one."""
    return words.to_numpy(zero_copy_only=False).tolist()


def following(contexts: pa.ListArray) -> np.ndarray:
    """One row of counts by the class before for each word."""
    counts, flat = np.zeros((len(contexts), GROUPS)), contexts.flatten()
    rows = np.repeat(np.arange(len(contexts)), np.diff(contexts.offsets.to_numpy()))
    counts[rows, flat.field("before").to_numpy()] = flat.field("n").to_numpy()
    return counts


def nearest(counts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class of the table (class before, class) that makes each word's contexts most likely."""
    smooth = table[:, :CLASSES] + MOVE_PRIOR
    return (counts @ np.log(smooth / smooth.sum(0))).argmax(1)


def class_table(contexts: DataFrame, choose: Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """How often each class follows each, with words in the classes chosen from (words, n, counts); -1: left out."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((GROUPS, GROUPS))
        for batch in batches:
            counts = following(batch.column("contexts"))
            classes = choose(batch.column("word"), batch.column("n").to_numpy(), counts)
            np.add.at(table.T, classes[classes >= 0], counts[classes >= 0])
        pairs = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int32)), pa.array(table.flat[pairs].astype(np.int64))], ["pair", "n"])

    summed = contexts.mapInArrow(add_up, "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(GROUPS * GROUPS)
    table[summed["pair"].to_numpy()] = summed["n"].to_numpy()
    return table.reshape(GROUPS, GROUPS)


def settled_table(contexts: DataFrame, seeds: dict[bytes, int]) -> np.ndarray:
    """Class table after all words of ``MIN_COUNT`` and more have moved for ``ROUNDS`` rounds, starting from the seeds."""
    common = contexts.where(F.col("n") >= MIN_COUNT)
    table = class_table(common, lambda words, n, counts: np.array([seeds.get(w, -1) for w in in_bulk(words)], np.int64))
    for _ in range(ROUNDS):
        table = class_table(common, lambda words, n, counts, table=table: nearest(counts, table))
    return table


def classed(words: pa.Array, n: np.ndarray, counts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Classes of words: learned ones, and for words under ``MIN_COUNT`` those of their shapes."""
    return np.where(n >= MIN_COUNT, nearest(counts, table), CLASSES + shapes(words))


def word_classes(contexts: DataFrame, table: np.ndarray) -> DataFrame:
    """(word, n, class) of all words."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, n = batch.column("word"), batch.column("n")
            classes = classed(word, n.to_numpy(), following(batch.column("contexts")), table)
            yield pa.RecordBatch.from_arrays([word, n, pa.array(classes, pa.int32())], ["word", "n", "class"])

    return contexts.mapInArrow(choose, "word binary, n bigint, class int")


@dataclass
class ClassModel:
    """What scoring needs: frequent words with their counts, classes and shares, and logarithms of the probabilities."""

    rows: list[bytes]
    counts: np.ndarray
    classes: np.ndarray
    shares: np.ndarray
    before: np.ndarray
    moves: np.ndarray
    unseen: np.ndarray
    total: int
    distinct: int


def train(texts: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model of all training texts, and (word, n, class, share) of all their words."""
    counts = word_counts(texts)
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    frequent = [*map(bytes, top["word"].to_pylist())]
    symbols = {word: i for i, word in enumerate([END, *(w for w in frequent if w != END)][:SEEDS])}
    classes = exchange_classes(symbol_pairs(texts, [*symbols], len(symbols) + SHAPES), CLASSES)
    seeds = {word: int(classes[i]) for word, i in symbols.items()}
    # The seeds' classes tell the contexts of frequent words apart, whose classes then tell those of all words apart.
    contexts = written(word_contexts(texts, frequent, seeds, rare=False), "frequent-contexts")
    found = word_classes(contexts.where(F.col("n") >= MIN_COUNT), settled_table(contexts, seeds)).toArrow()
    before = dict(zip(map(bytes, found["word"].to_pylist()), found["class"].to_pylist()))
    contexts = written(word_contexts(texts, frequent, before), "word-contexts")
    table = settled_table(contexts, before)
    words = written(word_classes(contexts, table), "word-classes")
    moves = class_table(contexts, lambda words, n, counts: classed(words, n, counts, table))
    # A word's share of its class; rare words leave room for words never seen.
    sizes = {r[0]: r[1:] for r in words.groupBy("class").agg(F.sum("n"), F.count(F.lit(1))).collect()}
    prior = np.where(np.arange(GROUPS) < CLASSES, 0, WORD_PRIOR)
    tokens_in, words_in = (np.array([sizes.get(c, (0, 0))[i] for c in range(GROUPS)], float) for i in (0, 1))
    moves += MOVE_PRIOR * ((prior > 0) | (words_in > 0))
    moves = np.log10(np.maximum(moves / moves.sum(1, keepdims=True), np.finfo(float).tiny))
    whole = np.log10(np.maximum(tokens_in + prior * (words_in + 1), WORD_PRIOR))
    scale = texts.sparkSession.createDataFrame([(c, float(prior[c]), float(whole[c])) for c in range(GROUPS)], "class int, prior double, whole double")
    words = words.join(F.broadcast(scale), "class").select("word", "n", "class", (F.log10(F.col("n") + F.col("prior")) - F.col("whole")).alias("share"))
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    rows = [*map(bytes, top["word"].to_pylist())]
    model = ClassModel(
        rows, *(top[c].to_numpy() for c in ("n", "class", "share")), groups_before(rows, before), moves, np.log10(WORD_PRIOR) - whole,
        int(tokens_in.sum()), int(words_in.sum()),
    )
    return model, words


class Scorer:
    def __init__(self, model: ClassModel) -> None:
        self.model = model
        self.known = pa.array(model.rows, pa.binary())

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Tokens, known tokens and both scores of each text, with all words that are not frequent taken as unseen, and those words."""
        model, size = self.model, len(texts)
        words, numbers = coded(texts)
        found = symbols_of(words, self.known)[numbers]
        before, rows = model.before[found[:-1]], found[1:]
        text = np.cumsum(numbers[:-1] == 0) - 1
        known = rows < len(model.rows)
        other = np.flatnonzero(~known)
        n_tokens = np.bincount(text, minlength=size)
        base = np.bincount(text[known], np.log10(model.counts + 1)[rows[known]], size) - n_tokens * np.log10(model.total + model.distinct + 1)
        shape_classes = CLASSES + rows[other] - len(model.rows)
        unseen = model.moves[before[other], shape_classes] + model.unseen[shape_classes]
        score = np.bincount(text[known], model.moves[before[known], model.classes[rows[known]]] + model.shares[rows[known]], size)
        score += np.bincount(text[other], unseen, size)
        rare = [words.take(pa.array(numbers[1:][other])), pa.array(before[other], pa.int32()), pa.array(unseen)]
        ends = pa.array(np.cumsum([0, *np.bincount(text[other], minlength=size)]), pa.int32())
        lists = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(rare, ["word", "before", "unseen"]))
        columns = [pa.array(n_tokens, pa.int64()), pa.array(np.bincount(text[known], minlength=size), pa.int64()), pa.array(base), pa.array(score), lists]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "n_known", "base", "score", "rare"])


@functools.lru_cache(maxsize=1)
def scorer(model: Broadcast) -> Scorer:
    return Scorer(model.value)


def score_texts(documents: DataFrame, model: ClassModel, words: DataFrame) -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score and score to (doc_id, held_out, text) rows.

    Words that are not frequent are looked up among all words; one never seen has count zero.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)
    fields = "n_tokens bigint, n_known bigint, base double, score double, rare array<struct<word:binary,before:int,unseen:double>>"

    @F.arrow_udf(fields)
    def scored(texts: pa.Array) -> pa.Array:
        return scorer(shared).score(texts)

    parts = documents.select("doc_id", "held_out", F.monotonically_increasing_id().alias("row"), scored("text").alias("s"))
    parts = written(parts.select("doc_id", "held_out", "row", "s.*"), "scored-texts")
    moves = spark.createDataFrame([(b, c, float(m)) for (b, c), m in np.ndenumerate(model.moves)], "before int, class int, move double")
    rare = parts.select("row", F.inline("rare")).join(words, "word").join(F.broadcast(moves), ["before", "class"])
    found = rare.groupBy("row").agg(
        F.count(F.lit(1)).alias("found"),
        F.sum(F.log10(F.col("n") + 1)).alias("base_found"),
        F.sum(F.col("move") + F.col("share") - F.col("unseen")).alias("score_found"),
    )
    return parts.join(found, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("base_found", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("score_found", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a class model learned outside the held-out seventh.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (a smoothed
    unigram model) and score (the class model). Null and empty texts are one end.
    """
    documents = corpus_table(spark, tables_dir, "documents").select("doc_id", "text", (fold("doc_id", 7) == 2).alias("held_out"))
    return score_texts(documents, *train(documents.where(~F.col("held_out")).select("text")))
