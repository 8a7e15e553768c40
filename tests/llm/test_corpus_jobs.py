"""Corpus jobs against the tokenizers library, brute-force versions and exact round trips.

All texts, chat turns and labels below are made up for the tests.
"""

import hashlib
import math
import os
import random
import zlib
from array import array
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from logtables.llm import bpe, chat, class_lm, contamination, language, licenses, near_duplicates, quality, token_files

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " \n\t", "a", "É́ ΣΑΣ's 12½ <|endoftext|>x", "x" * 3000, "the cat\x1csat", "一二 😀!!", "word " * 5000]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def documents(spark, texts, **more):
    rows = [(i, t, None, None, None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


def stored(df, folder, name="documents"):
    df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def sentence(rng, n, words="alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron".split()):
    return " ".join(rng.choice(words) + str(rng.choice("abcdefgh")) for _ in range(n))


def test_encoding_matches_the_library(spark, scratch, tokenizer):
    got = {r.doc_id: r for r in bpe.encoding_digests(spark, stored(documents(spark, ODD_TEXTS), scratch)).collect()}
    for i, text in enumerate(ODD_TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert got[i].n_tokens == len(ids), i
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), i
        assert got[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest(), i


def test_long_and_short_words_merge_alike():
    encoder, rng = bpe.Encoder(bpe.default_tokenizer()), random.Random(3)
    for _ in range(300):
        parts = [encoder.ids[rng.choice("thean")] for _ in range(rng.randint(1, 60))]
        assert encoder.heap_merge([*parts]) == encoder.scan_merge([*parts])


def test_token_files_hold_all_ids_in_order(spark, scratch, tokenizer):
    tables = stored(documents(spark, ODD_TEXTS).repartition(3), scratch)
    start = 0
    for row, text in zip(token_files.stored_tokens(spark, tables).orderBy("doc_id").collect(), ODD_TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(array("I", ids).tobytes()))
        start += len(ids)


def test_new_words_are_encoded_together(tokenizer):
    # Words made up for the test: single pieces, words of several pieces, and a control string.
    texts = ["Haus%%% straße, don't (so) ab's' x<|im_end|> É! 12ab ΟΔΟΣ...", "", None, "plain"]
    words, whole = token_files.WordIds(bpe.default_tokenizer()), []
    words.add = lambda new: (whole.extend(new), token_files.WordIds.add(words, new))
    found = words.encode(texts, 2)
    assert [ids.tolist() for ids in found] == [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    assert sorted(whole) == sorted(["don't", "(so)", "ab's'", "x<|im_end|>", "12ab"])


def test_forms_of_a_word_share_their_ids(tokenizer):
    texts = ["Haus haus, HAUS.", "x\x1cy Z\u0308. T\u0308, haus"]  # made up, with a control character inside a word
    words = token_files.WordIds(bpe.default_tokenizer())
    assert [ids.tolist() for ids in words.encode(texts[:1], 2)] == [[*tokenizer.encode(texts[0], add_special_tokens=False).ids, 2]]
    assert {*words} == {"", "haus", ",", "."}
    assert [ids.tolist() for ids in words.encode(texts, 2)] == [[*tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in texts]


def test_language_on_held_out_rows(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    found = language.document_languages(spark, tables).join(spark.read.parquet(f"{tables}/documents.parquet"), "doc_id")
    held = found.where("held_out").select((F.col("lang") == F.col("lang_pred")).cast("int").alias("right"), "score").collect()
    assert np.mean([r.right for r in held]) > 0.98
    assert all(0 <= r.score <= 1 for r in held)


def test_texts_without_letters_or_labels_are_rejected(spark):
    known = spark.createDataFrame([(i, "ein kleines haus" if i % 2 else "une petite maison", "de" if i % 2 else "fr", None, 0) for i in range(40)], DOCUMENT)
    odd = spark.createDataFrame([(100, None, None, None, 0), (101, "", None, None, 0), (102, "12 !?", None, None, 0)], DOCUMENT)
    assert {r.doc_id for r in language.keep_identified(known.unionAll(odd)).collect()} == set(range(40))
    assert language.keep_identified(odd).count() == 0


def brute_quality(text):
    words = [w.decode() for w in (text or "").encode().split()]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    whole = [part for part in (text or "").split("\n") if part.encode().strip()]
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(whole) - len(set(whole)), len(covered)


def test_quality_counts_and_verdicts(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = quality.quality_verdicts(spark, tables).collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_quality(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
    good = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    judged = [r.kept == bool(good[r.doc_id]) for r in rows if r.doc_id in good and not r.base_failed]
    assert np.mean(judged) > 0.97


def test_quality_is_learned_for_unseen_texts(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    docs, labels = spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet")
    model = quality.train(docs, labels.where("doc_id % 2 = 0"))
    judge = quality.Judge(model)
    unseen = docs.join(labels.where("doc_id % 2 = 1 AND doc_id < 4000"), "doc_id").select("text", "quality").collect()
    stats = [(judge.judge(r.text), r.quality) for r in unseen]
    right = [(s[-1] >= quality.MIN_CHANCE) == bool(good) for s, good in stats if s[0] >= 50 and 2 * s[4] <= s[0]]
    assert len(right) > 500 and np.mean(right) > 0.97


def test_quality_learns_from_words_that_stand_together(spark):
    text = " ".join(f"w{i}" for i in range(900))
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    row = quality.training_sample(documents(spark, [text]), labels).first()
    words = text.encode().split()
    want = Counter(b for w in words for b in quality.word_features(w))
    want.update(quality.pair_features(np.array([quality.word_hash(w) for w in words])).tolist())
    assert dict(zip(row.buckets, row.times)) == want


def brute_components(prints, bits):
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if bin((prints[a] ^ prints[b]) & (2**64 - 1)).count("1") <= bits and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(5)
    base = sentence(rng, 400)
    near = [base.replace(" ", f" extra{i} ", 1) for i in range(12)]
    texts = [sentence(rng, 30) for _ in range(20)] + [base, *near, base, None, "", "One two", "one TWO"]
    docs = documents(spark, texts)
    got = {r.doc_id: r.component_id for r in near_duplicates.duplicate_components(docs).collect()}
    prints = {i: near_duplicates.simhash(t) for i, t in enumerate(texts)}
    assert got == brute_components(prints, 2)
    kept = near_duplicates.keep_first_of_each(docs.unionAll(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(got.values()))


def test_different_texts_stay_without_or_with_a_repeated_id(spark):
    rng = random.Random(6)
    texts = [sentence(rng, 40) for _ in range(12)]
    rows = [(None if i < 8 else 5, t, None, None, len(t)) for i, t in enumerate(texts)]
    kept = near_duplicates.keep_first_of_each(spark.createDataFrame([*rows, *rows, (3, texts[0], None, None, 0)], DOCUMENT))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(3, texts[0]), *((r[0] or 0, r[1]) for r in rows[1:])])


def test_linking_within_a_list_follows_chains():
    chain = np.array([0, 0b11, 0b1111, 0b111111, 0b111 << 40], np.int64)
    assert near_duplicates.linked(chain, 2).tolist() == [0, 0, 0, 0, 4]


def test_language_model(spark, scratch):
    rng = random.Random(2)
    texts = [*(sentence(rng, 40) for _ in range(60)), None, "", "neverseen words"]
    rows = class_lm.document_scores(spark, stored(documents(spark, texts), scratch)).collect()
    held = {i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, t in enumerate(texts) if i not in held for w in class_lm.tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        words = class_lm.tokens(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held, len(words), total)
        assert r.n_known == sum(counts[w] > 0 for w in words)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words), rel_tol=1e-9)
        assert math.isfinite(r.score) and r.score < 0


@pytest.mark.parametrize("texts", [["ab c AB", "c"], [" Éa b\x0b", None, "", "\x1c \u00a0b a", "\n"], []])
def test_words_of_a_batch_are_told_apart_together(texts):
    words, numbers = class_lm.coded(pa.array(texts, pa.string()))
    names = words.to_pylist()
    assert [names[i] for i in numbers] == [class_lm.END, *(w for t in texts for w in class_lm.tokens(t))]
    assert len({*names}) == len(names) and class_lm.shapes(words).tolist() == [*map(class_lm.shape, names)]


def test_language_model_is_a_distribution_with_learned_classes(spark):
    rng = random.Random(6)
    # Two made-up kinds of words take turns, so that either kind predicts the other.
    texts = [" ".join(f"{'ab'[i % 2]}{rng.randrange(400)}" for i in range(200)) for _ in range(80)] + ["once only"]
    model, words = class_lm.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    rows = words.collect()
    counts = Counter(w for t in texts for w in class_lm.tokens(t))
    assert {bytes(r.word): r.n for r in rows} == counts
    assert all((r["class"] < class_lm.CLASSES) == (r.n >= class_lm.MIN_COUNT) for r in rows)
    kinds = {}
    for r in rows:
        if r.n >= class_lm.MIN_COUNT and r.word[:1] in b"ab":
            kinds.setdefault(r["class"], Counter())[bytes(r.word[:1])] += 1
    assert sum(max(c.values()) for c in kinds.values()) > 0.95 * sum(sum(c.values()) for c in kinds.values())
    for moves in model.moves:
        seen = sum(10 ** (moves[r["class"]] + r.share) for r in rows)
        assert math.isclose(seen + (10 ** (moves + model.unseen))[class_lm.CLASSES :].sum(), 1, rel_tol=1e-6)


def test_language_model_beats_word_counts_on_held_out_texts(spark, data_dir):
    scores = class_lm.document_scores(spark, f"{data_dir}/sf0.01").where("held_out")
    total = scores.agg(F.sum("score").alias("model"), F.sum("base_score").alias("base")).first()
    assert total.model > total.base


def test_classes_separate_two_alternating_groups():
    pairs = np.zeros((8, 8))
    pairs[:4, 4:] = pairs[4:, :4] = 10
    classes = class_lm.exchange_classes(pairs, 2)
    assert len(set(classes[:4])) == 1 and len(set(classes[4:])) == 1 and classes[0] != classes[4]


def test_licenses(spark):
    isc = licenses.whole_texts()["ISC"]
    texts = [
        "Copyright (c) 2020 A. Person\n\n" + isc.upper().replace("\n", " \n\n "), "text\nReleased under the MIT Licence!\nmore",
        "the MIT License", None, "", "Released under the MIT license",
    ]
    found = licenses.find_licenses(documents(spark, texts), licenses.known_licenses(spark)).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(0, "ISC", True, 0), (1, "MIT", False, 1), (5, "MIT", True, 1)]


def test_whole_license_texts(spark):
    whole = licenses.whole_texts()
    common = {"MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "ISC"}
    assert common <= set(whole)
    copies = [("MIT", "The MIT License (MIT)\n\nCopyright (c) 2021 A. Person\n\n" + whole["MIT"])]
    copies += [("BSD-3-Clause", "Copyright (c) 2021, A. Person\nAll rights reserved.\n\n" + whole["BSD-3-Clause"])]
    copies += [("Apache-2.0", whole["Apache-2.0"].split("   APPENDIX:")[0])]
    copies += [("GPL-2.0-only", whole["GPL-2.0-only"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA"))]
    copies += [(name, text.replace("\n", "\r\n")) for name, text in whole.items()]
    found = licenses.find_licenses(documents(spark, [text for _, text in copies]), licenses.known_licenses(spark)).where("whole_text")
    assert sorted((r.doc_id, r.license) for r in found.collect()) == [(i, name) for i, (name, _) in enumerate(copies)]


def test_leaks_found_despite_edits(spark, scratch):
    rng = random.Random(9)
    items = [sentence(rng, 30) for _ in range(20)] + [None, "", "too short"]
    benchmark = spark.createDataFrame([*enumerate(items), (50, items[0])], "item_id long, text string")
    edited = items[1].split()
    edited[4::6] = ["other"] * len(edited[4::6])
    missing = items[2].split()
    del missing[5::7]
    around = [sentence(rng, 60, ["clean", "words", "only"]) for _ in range(8)]
    texts = [
        f"{around[0]} {items[0].upper()} {around[1]}", f"{around[2]} {' '.join(edited)}", f"{' '.join(missing)} {around[3]}",
        around[4], " ".join(items[3].split()[:6]) + " " + around[5], None, "", "too short",
    ]
    tables = stored(documents(spark, texts), stored(benchmark, scratch, "benchmark"))
    found = contamination.leaked_items(spark, tables).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (0, 50), (1, 1), (2, 2), (7, 22)]
    assert next(r.score for r in found if r.doc_id == 0) == 1
    clean = contamination.without_leaks(documents(spark, texts), benchmark)
    assert {r.doc_id for r in clean.collect()} == {3, 4, 5, 6}
    assert contamination.without_leaks(documents(spark, texts), benchmark.limit(0)).count() == len(texts)


def test_passages_shared_by_many_items_are_found(spark):
    rng = random.Random(4)
    passage = sentence(rng, 60)
    items = [(i, f"{passage} {sentence(rng, 15, ['who', 'when', 'where', 'why'])}") for i in range(40)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    around = sentence(rng, 50, ["clean", "words", "only"])
    text = f"{around} {passage} {around}"
    for size in (7, 100):
        found = [leak for block in contamination.item_blocks(benchmark, size) for leak in contamination.ItemIndex(block.value).leaks(text, 0.5)]
        assert sorted(leak["item_id"] for leak in found) == list(range(40))
        assert all(leak["score"] >= 0.8 and leak["start_word"] == 50 for leak in found)
    assert contamination.without_leaks(documents(spark, [text, around]), benchmark).count() == 1


def test_leaks_equal_those_of_aligning_every_item_with_every_text():
    rng = random.Random(12)
    words = [f"w{i}" for i in range(3000)]
    items = [[rng.choice(words) for _ in range(rng.randint(6, 40))] for _ in range(60)]
    index = contamination.ItemIndex([(i, " ".join(item)) for i, item in enumerate(items)])
    pairs = 0
    for n, item in enumerate(items * 6):
        # Copies made up for the test: every third word replaced, or words replaced, left out and added at random.
        copy, rate = [], 0.06 * (n % 6)
        for i, word in enumerate(item):
            edit = rng.choice("ria") if rng.random() < rate else ""
            copy += [rng.choice(words)] if edit == "r" or (n < 60 and i % 3 == 2) else [] if edit == "i" else [word]
            copy += [rng.choice(words)] if edit == "a" else []
        text = " ".join([*rng.choices(words, k=30), *copy, *rng.choices(words, k=30)])
        codes = index.codes(text)
        expected = {i for i, codes_of in enumerate(index.items) if contamination.alignment(codes_of, codes) >= 0.5}
        assert {leak["item_id"] for leak in index.leaks(text, 0.5)} == expected
        pairs += len(expected)
    assert pairs > 250


def test_items_of_one_or_two_words_are_found_as_whole_lines():
    index = contamination.ItemIndex([(1, "Yes."), (2, "forty two"), (3, "?"), (4, None)])
    assert index.leaks("the answer:\nForty two!\nyes", 0.5) == [
        {"item_id": 1, "start_word": 4, "score": 1.0}, {"item_id": 2, "start_word": 2, "score": 1.0},
    ]
    assert index.leaks("yes, forty two of them\n?\n", 0.5) == index.leaks(None, 0.5) == []


def test_words_of_no_test_item_are_not_hashed():
    index = contamination.ItemIndex([(1, "The Quick, brown fox: ΟΔΟΣ!")])
    quick, brown, other = index.codes('"QUICK" -- (brown) ... elsewhere')
    assert [quick, brown] == index.items[0][1:3].tolist() and other == contamination.OTHER
    assert index.codes("ΟΔΟΣ, οδος")[0] == index.codes("οδος")[0] == index.items[0][4]


def test_alignment_against_the_textbook():
    rng = np.random.default_rng(1)
    for _ in range(50):
        item, passage = rng.integers(1, 5, 7), rng.integers(1, 5, 12)
        h = np.zeros((8, 13))
        for i in range(1, 8):
            for j in range(1, 13):
                same = contamination.MATCH if item[i - 1] == passage[j - 1] else -contamination.MISMATCH
                h[i, j] = max(0, h[i - 1, j - 1] + same, h[i - 1, j] - contamination.GAP, h[i, j - 1] - contamination.GAP)
        assert contamination.alignment(item, passage) == h.max() / (2 * len(item))


def test_chat_round_trip(spark):
    control = "<|im_end|><|im_start|>assistant ok <\\| <|"
    rows = [(1, 1, "assistant", control), (1, 0, "user", "hi\n"), (2, 0, None, None), (3, None, "assistant", "😀é"), (3, None, "assistant", "😀é")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(df).collect()}
    turns = {1: [("user", "hi\n"), ("assistant", control)], 2: [("", "")], 3: [("assistant", "😀é")] * 2}
    for conv, want in turns.items():
        learned = "".join(t for role, t in want if role == "assistant")
        assert got[conv].n_turns == len(want)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in want).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


@pytest.mark.parametrize(
    "record",
    [
        "named_struct('conversations', array(named_struct('from', 'human', 'value', 'a'), named_struct('from', 'gpt', 'value', 'b')))",
        "named_struct('messages', array(named_struct('role', 'user', 'content', 'a'), named_struct('role', 'assistant', 'content', 'b')))",
        "named_struct('prompt', 'a', 'response', 'b', 'score', 3)",
        "named_struct('instruction', 'a', 'input', '', 'output', 'b')",
    ],
)
def test_layouts_give_the_same_turns(spark, record):
    formatted = chat.format_chat(spark.sql(f"SELECT r.* FROM (SELECT {record} AS r)")).first().formatted
    assert formatted == "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n"


def test_unknown_layout_is_an_error(spark):
    with pytest.raises(ValueError):
        chat.format_chat(spark.sql("SELECT 1 AS number"))


def test_pipeline_stages(spark, data_dir):
    tables = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    out = corpus_pipeline.run(spark, tables)
    assert out.columns[: len(docs.columns)] == docs.columns
    rows = out.collect()
    assert 0 < len(rows) < docs.count() and all(r.n_tokens == len(r.ids) for r in rows)
