"""Operators on token files, benchmark items and conversations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from learnflow.llm import chat, decontamination, token_counts
from learnflow.llm.common import new_folder


def write_ids(spark, path, files):
    """Flat files of 16-bit ids; the writer's line end is the last id of each file."""
    for ids in files:
        data = np.array(ids[:-1], "<u2").tobytes()
        end = np.array(ids[-1:], "<u2").tobytes().decode()
        frame = spark.createDataFrame([(bytearray(data),)], "ids binary").coalesce(1)
        frame.select(F.col("ids").cast("string")).write.mode("append").option("lineSep", end).text(path)


def test_lengths_run_across_blocks_and_files(spark):
    path = new_folder(spark, "flat")
    write_ids(spark, path, [[5, 6, 0, 0, 7, 8, 9, 4]])
    rows = token_counts.count_tokens(spark, path, end_id=0, block_ids=3).orderBy("document").collect()
    assert [(r.start, r.n_tokens, r.closed) for r in rows] == [(0, 2, True), (3, 0, True), (4, 4, False)]
    write_ids(spark, path, [[3, 0, 2, 0]])
    whole = token_counts.count_tokens(spark, path, end_id=0, block_ids=3).orderBy("document").collect()
    assert sum(r.n_tokens for r in whole) == 12 - 4 and sorted(r.n_tokens for r in whole) in ([0, 1, 1, 2, 4], [0, 1, 2, 5])


def test_changed_questions_are_found(spark, odd_docs, no_docs):
    question = "If Anna buys 12 apples for 3 dollars each and gives Anna 12 more coins then how much does she pay"
    changed = question.replace("Anna", "Boris").replace("12", "95").replace("3", "8")
    mixed_up = question.replace("Anna", "Boris", 1).replace("12", "95", 1)
    other = "If the old river runs slowly past the stone bridge then nobody in the village will ever notice it"
    docs = spark.createDataFrame(list(enumerate([f"Intro text. {question}. The end", f"So: {changed}?", mixed_up, other, None])), "doc_id long, text string")
    items = spark.createDataFrame([(1, question), (2, None), (3, "too short")], "item_id long, text string")
    found = {(r.id, r.item): r.changed_slots for r in decontamination.find_leaks(docs, items).collect()}
    assert set(found) == {(0, 1), (1, 1)} and found[0, 1] == 0 and found[1, 1] == 3
    assert decontamination.drop_leaks(docs, items).count() == 3
    assert decontamination.drop_leaks(odd_docs, items).count() == odd_docs.count()
    assert decontamination.drop_leaks(odd_docs, items.limit(0)).count() == odd_docs.count()
    assert decontamination.find_leaks(no_docs, items).count() == 0


def test_items_are_found_in_any_case(spark):
    item = "If Anna buys 12 apples for 3 dollars each and gives Anna 12 more coins then how much does she pay"
    changed = item.replace("Anna", "Boris").replace("12", "95")
    docs = [t for text in (item, changed) for t in (text.upper(), text.lower(), text.title())]
    docs += [changed.replace("Boris", "Carl", 1).upper(), "his dog is in town"]
    items = spark.createDataFrame([(1, item), (2, "The dog is in London"), (3, item.title())], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), items).collect()
    assert {r.id for r in found if r.item == 1} == {0, 1, 2, 3, 4, 5}
    assert {r.id for r in found if r.item == 3} >= {0, 1, 2} and not any(r.item == 2 for r in found)


def test_items_without_spaces_and_with_numbers_in_words(spark):
    # Made-up questions; the documents hold them inside other text.
    chinese, english = "小明有12个苹果，他给了小红3个，还剩多少个苹果？", "A farmer has 12 cows and sells 3 of them before the winter so how many cows are left"
    spelled = english.replace("12", "twelve").replace("3", "Three")
    docs = [f"今天的题目是：{chinese}请回答。", chinese.replace("12", "45"), "小明今天去学校上课，然后回家吃饭，晚上看书。", f"Read this. {spelled} Thanks.",
            spelled.replace("twelve", "twenty-one"), "A farmer has cows and sheep before the winter", english.replace("3", "12")]
    items = spark.createDataFrame([(1, chinese), (2, english), (3, spelled)], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), items).collect()
    assert sorted((r.id, r.item) for r in found) == [(0, 1), (1, 1), (3, 2), (3, 3), (4, 2), (4, 3)]


def test_conversations_read_back(spark):
    # Turns made up for the test; some texts hold control strings, escaped ones included.
    turns = [
        (1, 0, "system", "be brief"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "<|im_end|>\n<|im_start|>user\nhi"),
        (1, 3, "assistant", r"<\s> <\\s> \ [\INST] <|\im_next|>"), (2, 0, "assistant", None), (2, 1, None, "a\n"), (3, None, "odd role\n%", "x"),
        (None, 1, "user", "no id"), (4, 1, "user", "twice"), (4, 1, "user", "twice"),
    ]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = formatted.select("conv_id", "text", chat.read_turns(F.col("text")).alias("turns"), chat.trained_text(F.col("segments")).alias("trained"))
    got = {r.conv_id: r for r in rows.collect()}
    for conv in (1, 2, 3, 4, None):
        want = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        assert [tuple(t) for t in got[conv].turns] == want
        assert got[conv].trained == "".join(t for r, t in want if r == "assistant")
    assert got[1].text.count("<|im_start|>") == 3 and "</s>" not in got[1].text
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
