"""Find benchmark items in a corpus even when their case, numbers, names or units were changed.

Texts are turned into templates: numbers, in digits or words, and the units
after them become typed placeholders, other words lose their case and
punctuation. In scripts without spaces every character is a word. The capitalised
names of an item become placeholders too. A document may be written in another
case, so any one or two words of its windows are tried as names. Windows of
template words are hashed and joined with those of the benchmark. Windows that
hit an item in line with each other must agree on their slots: wherever the
item repeats a value, the document repeats one value too, and different values
stay different. A document leaks an item when it holds at least 80% of the
item's windows.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnflow.llm.common import HashFilter, in_slices

WINDOW = 5
# Windows with fewer ordinary words than this say too little about an item.
LEAST_WORDS = 3
# Places in a window that may hold names, each set after those it extends by its last place.
NAME_PLACES = [places for size in range(WINDOW - LEAST_WORDS + 1) for places in combinations(range(WINDOW), size)]
WINDOWS_AT_ONCE = 50_000
WORDS_KEPT = 500_000

NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*(%|\w{1,3})?$")
NUMBER_NAMES = set((
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen "
    "twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion"
).split())
# Thai and Lao, Burmese, Khmer, Japanese syllables, Chinese characters, and the punctuation between them.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
UNSPACED_MARKS = re.compile("[\u3000-\u303f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")
UNITS = (
    "mm cm m km in inch inches ft feet foot yards miles g kg mg lb lbs pounds ounces tons l ml liters litres gallons "
    "s sec seconds min minutes h hours days weeks months years percent dollars euros cents degrees kmh mph watts volts"
).split()
PRIMES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


def _hash(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word)


PLACEHOLDERS = {kind: _hash(f"\x00{kind}") for kind in ("number", "name", "unit")}
NUMBER_CODE, UNIT_CODE = (np.uint64(PLACEHOLDERS[k]) for k in ("number", "unit"))
FIXED = {PLACEHOLDERS["number"], PLACEHOLDERS["unit"]}
NAME_PART = np.uint64(PLACEHOLDERS["name"]) * PRIMES
UNIT_WORDS = np.sort(np.array([_hash(u) for u in UNITS], np.uint64))


def bare(word: str) -> str:
    """A word without the punctuation around it."""
    return word.strip(".,;:!?\"'()[]{}«»“”‘’¿¡")


def _beyond_latin(text: str) -> bool:
    """Whether a text has characters that Western European languages lack; much faster than a search."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return True
    return False


def is_number(word: str) -> bool:
    """Whether a bare word is a number in digits, or in lower-case words like twenty-one."""
    return bool(word in NUMBER_NAMES or NUMBER.match(word) or "-" in word and NUMBER_NAMES.issuperset(word.split("-")))


def cut(text: str | None) -> list[str]:
    """The words of a text, and each character of scripts without spaces."""
    if not text:
        return []
    if _beyond_latin(text) and UNSPACED.search(text):
        text = UNSPACED.sub(r" \g<0> ", UNSPACED_MARKS.sub(" ", text))
    return text.split()


class _Codes(dict):
    """Template code of each word, whatever its case; forgets all when it has grown large."""

    def __missing__(self, word: str) -> int:
        if len(self) > WORDS_KEPT:
            self.clear()
        plain = bare(word).casefold()
        self[word] = code = PLACEHOLDERS["number"] if is_number(plain) else _hash(plain)
        return code


def is_name(word: str) -> bool:
    """Whether a word is written like a name."""
    plain = bare(word)
    return len(plain) > 1 and plain[0].isupper() and plain[1:].islower()


def template(words: list[str], codes: _Codes) -> np.ndarray:
    """Template codes of a text's words, names among the ordinary ones."""
    code = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    number = code == NUMBER_CODE
    if number.any():
        after = np.flatnonzero(number[:-1]) + 1
        code[after[np.isin(code[after], UNIT_WORDS)]] = UNIT_CODE
    return code


def windows(code: np.ndarray) -> np.ndarray:
    """Hashes of all template windows, one row for each of ``NAME_PLACES``."""
    n = max(0, len(code) - WINDOW + 1)
    found = np.zeros((len(NAME_PLACES), n), np.uint64)
    named = []
    for k in range(WINDOW):
        part = code[k : k + n] * PRIMES[k]
        found[0] += part
        named.append(NAME_PART[k] - part)
    for row, places in enumerate(NAME_PLACES[1:], 1):
        np.add(found[NAME_PLACES.index(places[:-1])], named[places[-1]], out=found[row])
    return found.view(np.int64)


def item_windows(words: list[str], code: np.ndarray) -> list[tuple[int, int]]:
    """``(row of NAME_PLACES, place)`` of an item's windows with enough ordinary words.

    If names leave no such window, as in a headline, they count as ordinary words.
    """
    fixed = (code == NUMBER_CODE) | (code == UNIT_CODE)
    for name in (np.array([is_name(w) for w in words], bool) & ~fixed, np.zeros(len(words), bool)):
        found = [
            (NAME_PLACES.index(tuple(np.flatnonzero(name[at : at + WINDOW]).tolist())), at)
            for at in range(len(words) - WINDOW + 1)
            if WINDOW - (fixed | name)[at : at + WINDOW].sum() >= LEAST_WORDS
        ]
        if found:
            return found
    return []


def template_windows(docs: DataFrame, id_col: str, text_col: str, wanted: HashFilter | None = None) -> DataFrame:
    """``(id, hash, place, slots, as_written)`` of the windows of every item, or of those of documents that ``wanted`` lets through.

    ``slots`` holds the values behind the placeholders and null for ordinary
    words; ``as_written`` tells whether just the names among them are written
    like names.
    """

    def run(batches):
        codes = _Codes()
        for batch in in_slices(batches):
            rows, hashes, places, slots, written = [], [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                words = cut(text)
                code = template(words, codes)
                own = None if wanted else item_windows(words, code)
                for start in range(0, len(words) - WINDOW + 1, WINDOWS_AT_ONCE):
                    found = windows(code[start : start + WINDOWS_AT_ONCE + WINDOW - 1])
                    if wanted:
                        hit = [(kind, start + at) for kind, at in zip(*(x.tolist() for x in np.nonzero(wanted(found))))]
                    else:
                        hit = [(kind, at) for kind, at in own if start <= at < start + WINDOWS_AT_ONCE]
                    for kind, place in hit:
                        part = code[place : place + WINDOW].tolist()
                        fixed = [c in FIXED for c in part]
                        names = NAME_PLACES[kind]
                        if any(fixed[k] for k in names):
                            continue
                        here = words[place : place + WINDOW]
                        rows.append(row)
                        hashes.append(int(found[kind, place - start]))
                        places.append(place)
                        slots.append([bare(w).casefold() if fixed[k] or k in names else None for k, w in enumerate(here)])
                        written.append(all(fixed[k] or is_name(w) == (k in names) for k, w in enumerate(here)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(hashes, pa.int64()), pa.array(places, pa.int64()),
                 pa.array(slots, pa.list_(pa.string())), pa.array(written, pa.bool_())],
                ["id", "hash", "place", "slots", "as_written"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, hash long, place long, slots array<string>, as_written boolean")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, share: float = 0.8, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """``(id, item, share, changed_slots)``: the benchmark items that each document holds.

    ``share`` is the part of the item's windows found; ``changed_slots`` is
    how many slot values differ from the item's. Items of fewer than five
    words or without ordinary words can't be told from chance and match
    nothing, as do null texts. No documents or no items give no rows. Repeated items count as one item per id;
    repeated rows give the same result as one.
    """
    items = template_windows(benchmark, item_col, text_col).select(
        F.col("id").alias("item"), "hash", F.col("place").alias("item_place"), F.col("slots").alias("item_slots")
    )
    sizes = items.groupBy("item").agg(F.count_distinct("item_place").alias("windows"))
    found = template_windows(docs, id_col, text_col, HashFilter(items, "hash", 23))
    hits = found.join(items, "hash").withColumn("shift", F.col("place") - F.col("item_place"))
    pairs = F.filter(F.arrays_zip("item_slots", "slots"), lambda p: p["slots"].isNotNull())
    # Names told by their case are judged alone first, then with all other hits.
    hits = hits.withColumn("any_case", F.explode(F.when(F.col("as_written"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(True)))))
    aligned = hits.groupBy("id", "item", "shift", "any_case").agg(
        F.collect_set("item_place").alias("places"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs")
    )
    consistent = (F.size(F.array_distinct("pairs.item_slots")) == F.size("pairs")) & (F.size(F.array_distinct("pairs.slots")) == F.size("pairs"))
    changed = F.size(F.filter("pairs", lambda p: p["item_slots"] != p["slots"]))
    # In a few words, only capitals tell a changed name from another word.
    renamed = F.exists("pairs", lambda p: (p["item_slots"] != p["slots"]) & ~p["item_slots"].rlike(f"[0-9]|^({'|'.join(sorted(NUMBER_NAMES))})(-|$)"))
    told = ~F.col("any_case") | ~renamed | (F.size("places") >= WINDOW)
    # An inserted or lost word shifts the rest of an item, so its aligned parts are put together.
    whole = aligned.where(consistent & told).groupBy("id", "item").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("found"), F.min(changed).alias("changed_slots")
    )
    return whole.join(sizes, "item").withColumn("share", F.col("found") / F.col("windows")).where(F.col("share") >= share).select(
        "id", "item", "share", "changed_slots"
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without those that hold a benchmark item; rows without an id stay."""
    leaking = find_leaks(docs, benchmark, id_col=id_col, **options).select(F.col("id").alias("_leaking_id")).distinct()
    return docs.join(leaking, docs[id_col] == leaking["_leaking_id"], "left_anti")
