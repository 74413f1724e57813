"""Operators that give one result per document, against brute-force versions."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from learnflow.llm import backoff_lm, mixing, quality_classifier, sanitisation, simhash, target_likeness, token_store
from learnflow.llm.common import in_slices, new_folder

SPACE = " \t\n\x0b\x0c\r"


def words(text):
    for c in SPACE:
        text = (text or "").replace(c, " ")
    return [w for w in text.split(" ") if w]


def docs_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_near_duplicates_match_all_pairs(spark, odd_docs):
    rng = np.random.default_rng(3)
    base = [" ".join(rng.choice(list("abcdefghij"), 60)) for _ in range(12)]
    near = [t[:-k] for t in base for k in (0, 0, 2, 4, 8)]
    docs = docs_of(spark, near).unionByName(odd_docs.select(F.col("doc_id") + 1000, "text").toDF("doc_id", "text"))
    rows = simhash.near_duplicates(docs).collect()
    bits = np.array([r.fingerprint for r in rows], np.int64).view(np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits) <= 4
    for _ in range(6):
        near = (near.astype(int) @ near) > 0
    ids = [r.id for r in rows]
    want = [min(i for i, n in zip(ids, line) if n and i is not None) if any(n and i is not None for i, n in zip(ids, line)) else None for line in near]
    assert [r.component for r in rows] == want


def test_anchors_meet_within_one_bit():
    values = np.random.default_rng(1).integers(0, 1 << 22, 200)
    for bit in range(22):
        (r, a), (s, b) = simhash.anchors(values, 22), simhash.anchors(values ^ 1 << bit, 22)
        assert all(set(a[r == k]) & set(b[s == k]) for k in range(200))


def test_dropping_near_duplicates_keeps_one_and_all_columns(odd_docs):
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = Counter(r.text for r in kept.collect())
    assert texts["same text here and now for all"] == 1 and texts["text without an id"] == 1


def test_mix_meets_targets(spark):
    rng = np.random.default_rng(5)
    texts = ["w " * int(n) for n in rng.integers(0, 60, 3000)]
    docs = docs_of(spark, texts).withColumn("source", F.when(F.col("doc_id") % 3 == 0, "hot").when(F.col("doc_id") % 50 > 1, F.concat(F.lit("s"), F.col("doc_id") % 7)))
    rows = mixing.mix(docs).collect()
    assert len(rows) == 3000 and sorted(rows) == sorted(mixing.mix(docs.repartition(5)).collect())
    total = sum(r.size for r in rows)
    targets = {r.source: r.target for r in rows}
    assert math.isclose(sum(targets.values()), 1.5 * total)
    for source, target in targets.items():
        taken = sum(r.size * r.copies for r in rows if r.source == source)
        assert abs(taken - target) <= 60
        assert target <= 2 * sum(r.size for r in rows if r.source == source) + 1e-6
    assert max(r.copies for r in rows) <= 2


def test_water_fill_reshares_the_excess(spark):
    sources = spark.createDataFrame([("a", 5.0, 10), ("b", 2.0, 100), ("c", 1.0, 100), ("d", 5.0, 0)], "source string, weight double, source_size long")
    got = {r.source: r.target for r in mixing.water_fill(sources, 1.5, 2).collect()}
    assert got == pytest.approx({"a": 20, "b": 2 * (315 - 20) / 3, "c": (315 - 20) / 3, "d": 0})


def test_mix_of_odd_rows(odd_docs, no_docs):
    assert mixing.mix(odd_docs).count() == odd_docs.count()
    assert mixing.take_mix(odd_docs).columns == odd_docs.columns
    assert mixing.mix(no_docs).count() == mixing.take_mix(no_docs).count() == 0


def test_classifier_on_held_out_texts(spark, odd_docs, no_docs):
    rng = np.random.default_rng(2)
    good, bad = ["river", "stone", "garden", "letter"], ["XX$$", "!!WIN", "click%%"]
    texts = [" ".join(rng.choice(bad if i % 4 == 0 else good, 20)) for i in range(400)]
    docs = docs_of(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    model = quality_classifier.fit(docs, labels, usable=F.col("doc_id") < 300)
    rows = quality_classifier.score(docs.where("doc_id >= 300"), model).collect()
    assert all((r.score >= 0.5) == (r.id % 4 != 0) for r in rows)
    scores = {r.id: r.score for r in quality_classifier.score(odd_docs, model).collect()}
    assert scores[0] == scores[1] == scores[2] and all(0 <= s <= 1 for s in scores.values())
    assert quality_classifier.drop_low_quality(docs, model).count() == 300
    even = quality_classifier.fit(no_docs, labels.limit(0))
    assert {r.score for r in quality_classifier.score(odd_docs, even).collect()} == {0.5}


def test_language_model_against_counts(spark, odd_docs, no_docs):
    texts = ["A b c a b", "a b c a b", "b a unseen", None, "c c c", "a b"]
    docs = docs_of(spark, texts)
    rows = {r.id: r for r in backoff_lm.score_texts(docs, F.col("doc_id") == 2, order=2).collect()}
    lists = [[w.lower() for w in words(t)] + ["<end>"] for t in texts]
    learned = [x for i, x in enumerate(lists) if i != 2]
    one = Counter(w for x in learned for w in x)
    two = Counter(p for x in learned for p in zip(x, x[1:]))
    n, once = sum(one.values()), max(1, sum(c == 1 for c in one.values()))

    def chance(word, before):
        p = (one[word] or once) / (n + once)
        if before is None or not one[before]:
            return p
        left = float(backoff_lm.backoff(np.array(one[before])))
        return (two[before, word] + left * p) / (one[before] + left)

    for i, x in enumerate(lists):
        assert rows[i].base_score == pytest.approx(sum(math.log10((one[w] + 1) / (n + len(one) + 1)) for w in x))
        assert rows[i].score == pytest.approx(sum(math.log10(chance(w, b)) for b, w in zip([None, *x], x)))
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(x), sum(one[w] > 0 for w in x), n)
    assert backoff_lm.score_texts(odd_docs, F.lit(False), order=3).count() == odd_docs.count()
    assert backoff_lm.score_texts(no_docs, F.lit(False)).count() == 0


def test_many_parts_of_the_hashes_stay_apart():
    part_bits, low_bits = 20, backoff_lm.HASH_BITS - 20
    block = backoff_lm.Block([" ".join(map(str, range(200_000))).encode()], [part_bits + low_bits])
    keys, counts = backoff_lm.list_counts(block.keys[0], np.ones(len(block.place), np.uint64))
    parts = backoff_lm.deal(keys, low_bits)
    assert len(keys) == 200_001 and set(counts) == {1} and [a for _, a, _ in parts] == [0, *(b for *_, b in parts[:-1])]
    # Over 65,536 parts are used, each once, and none is sent without an n-gram.
    assert 170_000 < len({part for part, *_ in parts}) == len(parts) and all(a < b for _, a, b in parts)


def test_longer_contexts_match_a_plain_model(spark):
    draw = np.random.default_rng(8)
    texts = [" ".join(draw.choice(list("abcd"), draw.integers(0, 30))) for _ in range(40)]
    rows = {r.id: r for r in backoff_lm.score_texts(docs_of(spark, texts).repartition(4), F.col("doc_id") % 5 == 2).collect()}
    lists = [[*t.split(), "<end>"] for t in texts]
    counts = Counter(tuple(x[k : k + n]) for i, x in enumerate(lists) if i % 5 != 2 for n in (1, 2, 3) for k in range(len(x) - n + 1))
    total = sum(c for gram, c in counts.items() if len(gram) == 1)

    def chance(word, context):
        if not context:
            return counts[word,] / (total + 1)
        if not counts[context]:
            return chance(word, context[1:])
        left = float(backoff_lm.backoff(counts[context]))
        return (counts[*context, word] + left * chance(word, context[1:])) / (counts[context] + left)

    assert min(c for gram, c in counts.items() if len(gram) == 1) > 1
    for i, x in enumerate(lists):
        assert rows[i].score == pytest.approx(sum(math.log10(chance(w, tuple(x[max(0, k - 2) : k]))) for k, w in enumerate(x)))


def test_quality_rules_count_words_lines_and_repeats(spark, odd_docs, no_docs):
    phrase = "a b c d e f g h"
    texts = [f"{phrase} x {phrase}\n{phrase}\n\n{phrase}", "p q r s t u v w", "#$ & x\n#$ & x", "z " * 40, *[r.text for r in odd_docs.collect()]]
    docs = docs_of(spark, texts)
    ratios = target_likeness.fit(docs, docs.where("doc_id < 2"))
    for r in target_likeness.judge(docs, ratios).collect():
        w = words(texts[r.id])
        places = {}
        for k in range(len(w) - 7):
            places.setdefault(tuple(w[k : k + 8]), []).append(k)
        covered = {k + j for ks in places.values() if len(ks) > 1 for k in ks for j in range(8)}
        lines = [x for x in (texts[r.id] or "").split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.kept <= (not r.base_failed)
    assert target_likeness.judge(no_docs, ratios).count() == 0


def test_personal_data_and_disclosing_words(spark, odd_docs, no_docs):
    # All addresses and numbers are made up for the test.
    texts = [f"{a} {b} zorblat ann@mail.example.org {c} {d}" for a, b, c, d in
             (("red", "fox", "runs", "far"), ("old", "man", "sits", "here"), ("new", "car", "stops", "now"), ("big", "dog", "eats", "well"))]
    texts += ["the zorblat again", "1.2.3.4, 999.1.1.1, 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-9999", "é a@b a@b.c_d@e.f @x.y"]
    found = sanitisation.find_personal_data(docs_of(spark, texts), bits_left=0.7)
    rows = {r.id: r for r in found.collect()}
    assert [(s.kind, texts[5][s.start : s.end]) for s in rows[5].entities] == [
        ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert [texts[6][s.start : s.end] for s in rows[6].entities] == ["a@b.c", "_d@e.f"]
    assert [texts[4][s.start : s.end] for s in rows[4].terms] == ["zorblat"]
    clean = {r.id: r.text for r in sanitisation.redact(docs_of(spark, texts), found).collect()}
    assert clean[0] == "red fox  <email> runs far" and clean[4] == "the  again"
    assert sanitisation.find_personal_data(odd_docs).count() == odd_docs.count()
    assert sanitisation.find_personal_data(no_docs).count() == 0


def test_neighbours_of_every_entity_are_judged(spark):
    # All addresses are made up for the test.
    texts = ["the usual words " * 20_000, "the quendle bob@mail.example.org usual words", "no harbour here", "one harbour there", "any harbour now"]
    texts += ["usual tamsel harbour eve@mail.example.org the words"] * 20
    rows = sanitisation.find_personal_data(docs_of(spark, texts)).collect()
    terms = {texts[r.id][s.start : s.end] for r in rows for s in r.terms}
    assert terms == {"quendle", "tamsel"}


def test_words_cut_by_the_reach_are_no_neighbours():
    # The address is made up for the test.
    text = "x" * 30 + "," * (sanitisation.REACH - 5) + "bob@mail.example.org" + "," * (sanitisation.REACH - 5) + "y" * 30
    assert sanitisation.neighbours(text, sanitisation.entities(text)) == []
    near = f"{'x' * 30} bob@mail.example.org {'y' * 30}"
    assert len(sanitisation.neighbours(near, sanitisation.entities(near))) == 2


def test_token_store_round_trip(spark, odd_docs, no_docs, tokenizer_file):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(tokenizer_file)
    texts = [*[r.text for r in odd_docs.collect()], "don't  stop\n\nnow ", " lead\nline, it's 5km", "中文 text <|endoftext|>"]
    docs = docs_of(spark, texts)
    path = new_folder(spark, "store")
    token_store.write_store(docs, path, tokenizer_file, segment_ids=50)
    start = 0
    for r in token_store.with_starts(token_store.read_store(spark, path)).orderBy("id").collect():
        ids = np.array([*reference.encode(texts[r.id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    wanted = {r.id: r.ids for r in token_store.fetch(spark, path, [3, 4, 99]).collect()}
    assert wanted == {i: [*reference.encode(texts[i] or "", add_special_tokens=False).ids, 0] for i in (3, 4)}
    assert len(token_store.files_holding(spark, path, [3])) == 1 and token_store.files_holding(spark, path, [99]) == []
    assert token_store.fetch(spark, path, [99]).count() == 0
    for name, rows in (("odd", odd_docs), ("empty", no_docs)):
        path = new_folder(spark, name)
        token_store.write_store(rows, path, tokenizer_file)
        assert token_store.read_store(spark, path).count() == rows.count()


def test_hash_index_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(4).integers(-(1 << 62), 1 << 62, 5000))
    moves, slots = token_store.build_index(keys)
    assert sorted(slots) == list(range(len(keys)))
    assert (token_store.find_slots(keys, moves, len(keys)) == slots).all()


def test_large_batches_are_read_in_slices():
    batches = [pa.RecordBatch.from_pydict({"n": list(range(n))}) for n in (0, 7, 3)]
    assert [b.column(0).to_pylist() for b in in_slices(batches, 3)] == [[0, 1, 2], [3, 4, 5], [6], [0, 1, 2]]


def test_encoders_are_freed(tokenizer_file):
    first = token_store.encoder(tokenizer_file)
    assert token_store.encoder(tokenizer_file) is first
    token_store.forget_encoders()
    assert token_store.encoder(tokenizer_file) is not first
