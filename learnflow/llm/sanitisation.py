"""Find personal data, and the words that would still give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their
form. Removing them may not be enough: a word that hardly occurs but next to
one address identifies it as well. So the corpus tells how much each
neighbouring word discloses: who reads it still lacks ``-log2 P(entity | word)``
bits to know the entity. The neighbours of every entity are judged, those seen
once included. Words that leave too few bits are marked too, wherever they
occur, and are removed with the entities. The limit is the same for a corpus of
any size.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnflow.llm.common import HashFilter, materialise

KINDS = ("email", "ip", "card", "phone", "term")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
# A match can't begin inside a run of digits, since it would have begun with the run.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{3,}")
NEIGHBOURS = 3  # words to each side of an entity
REACH = 120  # characters to each side in which they are looked for
WORDS_KEPT = 500_000

Span = tuple[int, str, int]  # start, kind, end


def emails(text: str) -> list[Span]:
    """Addresses, leftmost first: each at-sign is tried with all that can stand before it."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if local else None
        if domain:
            found.append((at - local, "email", domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def entities(text: str) -> list[Span]:
    """Personal data in a text as ``(start, kind, end)``, by start and kind."""
    found = emails(text)
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                found.append((m.start(), "ip", m.end()))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), "card", m.end()))
        for m in PHONE.finditer(text) if "+" in text else ():
            if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
                found.append((m.start(), "phone", m.end()))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def _hash(text: str) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(text)).view(np.int64))


def neighbours(text: str, spans: list[Span]) -> list[tuple[int, int, int]]:
    """``(entity, word, surroundings)`` hashes for each word around each entity."""
    found = []
    for start, _, end in spans:
        low, high = max(0, start - REACH), end + REACH
        # Words that the reach cuts in two are no words of the text.
        while 0 < low < start and text[low - 1].isalpha():
            low += 1
        while end < high < len(text) and text[high].isalpha():
            high -= 1
        before = WORD.findall(text[low:start])[-NEIGHBOURS:]
        after = WORD.findall(text[end:high])[:NEIGHBOURS]
        words = [w.lower() for w in before + after]
        around = _hash(" ".join(words))
        found += [(_hash(text[start:end].lower()), _hash(w), around) for w in words]
    return found


def _with_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, key, text)``; rows that agree in id and key hold the same text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("key"), text.alias("text"))


def _count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)``: how often each word occurs, summed for each batch."""

    def run(batches):
        for batch in batches:
            counts = Counter()
            for text in batch.column(0).to_pylist():
                counts.update(WORD.findall(text))
            words = pa.array([_hash(w.lower()) for w in counts], pa.int64())
            yield pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    return texts.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _places(texts: DataFrame, wanted: HashFilter) -> DataFrame:
    """``(id, key, word, start, end)`` of every occurrence of the wanted words."""
    any_wanted = bool(wanted.map.any())

    def run(batches):
        known: dict[str, int | None] = {}
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(2).to_pylist() if any_wanted else ()):
                words = set(WORD.findall(text))
                if len(known) > WORDS_KEPT:
                    known.clear()
                new = [w for w in words if w not in known]
                if new:
                    hashes = np.array([_hash(w.lower()) for w in new])
                    known.update((w, h if ok else None) for w, h, ok in zip(new, hashes.tolist(), wanted(hashes).tolist()))
                if any(known[w] is not None for w in words):
                    hits = [(known[m[0]], m.start(), m.end()) for m in WORD.finditer(text) if known[m[0]] is not None]
                    rows += [row] * len(hits)
                    found += hits
            at = pa.array(rows, pa.int64())
            word, start, end = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), *(pa.array(x, pa.int64()) for x in (word, start, end))],
                ["id", "key", "word", "start", "end"],
            )

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {id_type}, key long, word long, start long, end long")


def find_personal_data(
    docs: DataFrame, bits_left: float = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, key, entities, terms)`` for every row, both ``array<struct<start, kind, end>>`` in code points.

    A word is a term to hide if it leaves at most ``bits_left`` bits to know an
    entity: two bits are a chance of one in four. ``P(entity | word)`` is the part of the word's
    occurrences that stand next to the entity, with one more assumed elsewhere.
    Copies of one passage around an entity count once. Terms that lie inside an
    entity aren't listed again. Null texts count as empty. Repeated rows get
    equal results; an empty table gives no rows.
    """
    texts = _with_key(docs, id_col, text_col)
    id_type = texts.schema["id"].dataType.simpleString()
    span = "array<struct<start: long, kind: string, end: long>>"

    def run(batches):
        span_type = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))
        near_type = pa.list_(pa.struct([("entity", pa.int64()), ("word", pa.int64()), ("around", pa.int64())]))
        for batch in batches:
            found = [(t, entities(t)) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([s for _, s in found], span_type),
                 pa.array([neighbours(t, s) for t, s in found], near_type)],
                ["id", "key", "entities", "near"],
            )

    near = "array<struct<entity: long, word: long, around: long>>"
    first = materialise(texts.mapInArrow(run, f"id {id_type}, key long, entities {span}, near {near}"))

    met = first.select(F.inline("near")).groupBy("entity", "word", "around").agg(F.count("*").alias("n"))
    pairs = met.groupBy("entity", "word").agg(F.sum("n").alias("beside"), F.count("*").alias("together"))
    totals = _count_words(texts)
    elsewhere = F.greatest(F.lit(0), F.col("n") - F.col("beside"))
    given = F.col("together") / (F.col("together") + elsewhere + 1)
    terms = materialise(pairs.join(totals, "word").where(-F.log2(given) <= bits_left).select("word").distinct())

    places = _places(texts, HashFilter(terms, "word", 26)).join(terms, "word")
    hidden = places.groupBy("id", "key").agg(
        F.sort_array(F.collect_set(F.struct("start", F.lit("term").alias("kind"), "end"))).alias("terms")
    ).withColumnsRenamed({"id": "term_id", "key": "term_key"})
    joined = first.join(hidden, F.col("id").eqNullSafe(F.col("term_id")) & (F.col("key") == F.col("term_key")), "left")
    outside = F.filter("terms", lambda t: ~F.exists("entities", lambda e: (t["start"] < e["end"]) & (e["start"] < t["end"])))
    return joined.select("id", "key", "entities", F.coalesce(outside, F.array().cast(span)).alias("terms"))


def redact(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text)`` with entities generalised to their kind, as in ``<email>``, and disclosing terms removed.

    ``found`` comes from :func:`find_personal_data` on the same documents.
    """
    marks = found.dropDuplicates(["id", "key"]).select(
        F.col("id").alias("mark_id"), F.col("key").alias("mark_key"), F.sort_array(F.concat("entities", "terms")).alias("marks")
    )
    rows = _with_key(docs, id_col, text_col)
    rows = rows.join(marks, F.col("id").eqNullSafe(F.col("mark_id")) & (F.col("key") == F.col("mark_key")))

    def run(batches):
        for batch in batches:
            texts = []
            for text, marks in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                parts, at = [], 0
                for mark in marks:
                    if mark["start"] >= at:
                        parts += [text[at : mark["start"]], "" if mark["kind"] == "term" else f"<{mark['kind']}>"]
                    at = max(at, mark["end"])
                texts.append("".join([*parts, text[at:]]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    return rows.select("id", "text", "marks").mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` by start and then kind, comma-joined."""
    rank = F.array(*[F.lit(k) for k in KINDS])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(rank, s["kind"]).alias("rank"), s["kind"].alias("kind"), s["end"].alias("end"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
