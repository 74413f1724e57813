"""Score texts with an n-gram model run as a weighted automaton.

States are the contexts seen in training. A state has an arc for each word
that followed it, which carries the smoothed log-probability and leads to the
longest known context it makes, and a failure arc to the next shorter context,
which carries the backoff weight. A text is scored in one pass from left to
right: take the arc for the next word, or fail until there is one.

The model has no size limit, so it is never whole in one place. Documents that
lie together form blocks. Each block lists its n-grams, hashed; the lists are
dealt by hash and summed, and every block gets back the corpus counts of just
its own n-grams. From those it builds the part of the automaton that its texts
can reach, which gives the same scores as the whole would. A block sends
nothing to a part of the hashes where it has no n-gram, so what is sent grows
with the texts at any number of blocks.
"""

from __future__ import annotations

import math
import zlib
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnflow.llm.common import materialise, shuffles_deleted

WORDS_KEPT = 500_000
END = b"\n"  # the token that closes a text; no word can equal it
HASH_BITS = 63
WORD_BITS, NGRAM_BITS = 48, 40  # bits of hash that tell the words and the longer n-grams of one part apart, while HASH_BITS allow it
BLOCK_BYTES = 5_000_000
BLOCKS_PER_PART = 4
# A context seen c times leaves its shorter context a pseudo-count of scale * c ** power.
BACKOFF_SCALE, BACKOFF_POWER = 2.0, 0.95
STEP = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """Hashes of words; forgets all when it has grown large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > WORDS_KEPT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()  # shared by the blocks that one Python process reads


def tokens(text: bytes | None) -> list[bytes]:
    """Words of a text with ASCII letters in lower case, then the end token."""
    return [*(text.lower().split() if text else ()), END]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * STEP
    return x ^ x >> np.uint64(29)


def ngram_hashes(words: np.ndarray, place: np.ndarray, order: int) -> list[np.ndarray]:
    """Hashes of the n-grams of each length up to ``order`` that end at each word.

    ``place`` is each word's place in its text. Where an n-gram would begin
    before the text, the hash is that of the shorter one, marked as longer.
    """
    found = [_mix(words)]
    for n in range(1, order):
        longer = found[-1] * STEP + np.uint64(n)
        longer[n:] += np.where(place[n:] >= n, words[: len(words) - n], np.uint64(0))
        found.append(_mix(longer))
    return found


def list_counts(keys: np.ndarray, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs in the texts to learn from."""
    marked = np.sort(keys << np.uint64(1) | learn)
    keys, learn = marked >> np.uint64(1), (marked & np.uint64(1)).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[starts], np.add.reduceat(learn, starts)


def deal(keys: np.ndarray, low_bits: int) -> list[tuple[int, int, int]]:
    """``(part, start, end)`` of the stretches of ascending keys that share the bits above ``low_bits``."""
    parts = keys >> np.uint64(low_bits)
    starts = np.flatnonzero(np.r_[True, parts[1:] != parts[:-1]])
    return list(zip(parts[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(keys)]))


def number(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct keys in order: the number at each place, and one place of each number."""
    order = np.argsort(keys)
    new = np.r_[True, np.diff(keys[order]) != 0]
    at = np.empty(len(keys), np.int64)
    at[order] = np.cumsum(new) - 1
    return at, order[new]


class Block:
    """The texts of a block as one run of hashed n-grams of each length, ``bits`` giving the length of their hashes."""

    def __init__(self, texts: list[bytes | None], bits: list[int]):
        lists = [tokens(t) for t in texts]
        self.sizes = np.array([len(x) for x in lists], np.int64)
        self.starts = np.r_[0, np.cumsum(self.sizes)]
        words = np.fromiter(map(_hashes.__getitem__, chain.from_iterable(lists)), np.uint64, self.starts[-1])
        place = np.arange(len(words)) - np.repeat(self.starts[:-1], self.sizes)
        found = ngram_hashes(words, place, len(bits))
        self.keys = [x >> np.uint64(64 - b) for x, b in zip(found, bits)]
        self.place = place


def backoff(count: np.ndarray) -> np.ndarray:
    """Pseudo-count that a context leaves to the shorter one: it grows with the count, as the words that may follow do."""
    return BACKOFF_SCALE * np.asarray(count, float) ** BACKOFF_POWER


class Automaton:
    """The states and arcs that a block can reach, from corpus counts of its n-grams.

    A state is a context of up to ``order - 1`` words, named by its length and
    its number among the block's n-grams of that length. An arc is named by
    the n-gram that it completes.
    """

    def __init__(self, block: Block, counts: list[np.ndarray], total: int, singles: int):
        numbered = [number(keys) for keys in block.keys]
        self.at = [at for at, _ in numbered]
        self.counts = counts
        unseen = max(1, singles)  # a new word is as likely as all words seen once together
        known = counts[0] > 0
        chance = np.where(known, counts[0], unseen) / (total + unseen)
        self.known = known.tolist()
        self.arcs: list[list[float | None]] = [np.log10(chance).tolist()]
        self.fails: list[list[float]] = [[]]
        for n in range(1, len(counts)):
            first = numbered[n][1]
            real = (counts[n] > 0) & (block.place[first] >= n)
            end = first[real]
            # The context ends one word earlier; without its first word the n-gram ends at the same word.
            seen = counts[n - 1][self.at[n - 1][end - 1]]
            longer = np.full(len(real), np.nan)
            longer[real] = (counts[n][real] + backoff(seen) * chance[self.at[n - 1][end]]) / (seen + backoff(seen))
            weights = np.log10(longer).astype(object)
            weights[~real] = None
            self.arcs.append(weights.tolist())
            seen = np.maximum(counts[n - 1], 1)
            self.fails.append(np.log10(backoff(seen) / (seen + backoff(seen))).tolist())
            chance = longer

    def score(self, start: int, end: int) -> float:
        """Log10 probability of the block's words from ``start`` to ``end``, in one pass from left to right."""
        arcs, fails, known, longest = self.arcs, self.fails, self.known, len(self.arcs) - 1
        total, length, context = 0.0, 0, ()
        for ngrams in zip(*(at[start:end].tolist() for at in self.at)):
            weight = arcs[length][ngrams[length]]
            while weight is None:
                total += fails[length][context[length - 1]]
                length -= 1
                weight = arcs[length][ngrams[length]]
            total += weight
            context = ngrams
            if length < longest:
                length = length + 1 if length or known[ngrams[0]] else 0
        return total


def _pack_keys(keys: np.ndarray) -> bytes:
    """Ascending keys as differences, in as few bytes each as the largest needs."""
    steps = np.diff(keys, prepend=np.uint64(0)).astype("<u8")
    width = max(1, -(-int(steps.max(initial=0)).bit_length() // 8))
    return bytes([width]) + steps.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpack_keys(data: bytes) -> np.ndarray:
    steps = np.zeros(((len(data) - 1) // data[0], 8), np.uint8)
    steps[:, : data[0]] = np.frombuffer(data, np.uint8, offset=1).reshape(-1, data[0])
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64)


def _packed(numbers: np.ndarray) -> bytes:
    return zlib.compress(numbers.astype("<u4").tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), "<u4").astype(np.int64)


def score_texts(docs: DataFrame, held_out: Column, order: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a model of the texts that aren't ``held_out``.

    Columns: id, held_out, n_tokens and n_known (tokens seen in training),
    train_tokens, base_score (add-one unigram) and score, both log10
    probabilities of the whole text, in which all unseen words count as one
    word. Null texts hold just the end token; a null ``held_out`` counts as
    false. Repeated rows are scored alike and count each time. No rows give
    no rows.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    part_bits = (size // BLOCK_BYTES // BLOCKS_PER_PART).bit_length()
    low_bits = [min(b, HASH_BITS - part_bits) for b in (WORD_BITS, *[NGRAM_BITS] * (order - 1))]
    id_type = dict(docs.dtypes)[id_col]
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).cast("binary").alias("text")
    )

    def pack(batches):
        """Rows that lie together, compressed as one: texts are read twice, and the second time by other tasks."""
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            cuts = np.flatnonzero(np.diff(ends // BLOCK_BYTES, prepend=0)).tolist()
            for start, end in pairwise(sorted({0, *cuts, len(batch)})):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(pa.concat_batches([batch.slice(start, end - start)]))
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block", "rows"])
                block += 1

    blocks = materialise(rows.mapInArrow(pack, "block long, rows binary"))

    def read(data: bytes) -> tuple[Block, np.ndarray, pa.Table]:
        table = pa.ipc.open_stream(data).read_all()
        return Block(table["text"].to_pylist(), [part_bits + b for b in low_bits]), table["held_out"].to_numpy(), table

    def list_ngrams(batches):
        for name, data in ((n, d) for batch in batches for n, d in zip(*(c.to_pylist() for c in batch.columns))):
            (block, held, _), out = read(data), []
            learn = np.repeat(~held, block.sizes).astype(np.uint64)
            for n, found in enumerate(block.keys):
                keys, counts = list_counts(found, learn)
                low = keys & np.uint64((1 << low_bits[n]) - 1)
                out += [(n, part, name, _pack_keys(low[a:b]), _packed(counts[a:b])) for part, a, b in deal(keys, low_bits[n])]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["n", "part", "block", "ngrams", "counts"])

    def add_up(table: pa.Table) -> pa.Table:
        keys = [_unpack_keys(x) for x in table["ngrams"].to_pylist()]
        counts = [_unpacked(x) for x in table["counts"].to_pylist()]
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(at, np.concatenate(counts), len(distinct)).astype(np.int64)
        answers = [_packed(x) for x in np.split(total[at], np.cumsum([len(k) for k in keys])[:-1])]
        once = [1] + [0] * (len(answers) - 1)  # the sums of a part are reported with its first block
        stats = [np.array(once) * int(x) for x in (total.sum(), (total > 0).sum(), (total == 1).sum())]
        return pa.table(
            [table["n"], table["part"], table["block"], pa.array(answers, pa.binary()), *map(pa.array, stats)],
            ["n", "part", "block", "counts", "total", "types", "singles"],
        )

    lists = blocks.mapInArrow(list_ngrams, "n long, part long, block long, ngrams binary, counts binary")
    with shuffles_deleted(docs.sparkSession):
        answers = materialise(lists.groupBy("n", "part").applyInArrow(
            add_up, "n long, part long, block long, counts binary, total long, types long, singles long"
        ))
    sums = answers.where("n = 0").agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "types", "singles"))).first()
    total, types, singles = sums

    def score_block(packed: pa.Table, found: pa.Table) -> pa.Table:
        block, held, table = read(packed["rows"][0].as_py())
        found = found.sort_by([("n", "ascending"), ("part", "ascending")])
        lengths, given = found["n"].to_numpy(), [_unpacked(x) for x in found["counts"].to_pylist()]
        counts = [np.concatenate([c for m, c in zip(lengths, given) if m == n]) for n in range(order)]
        model = Automaton(block, counts, total, singles)
        scores = [model.score(a, b) for a, b in zip(block.starts, block.starts[1:])]
        seen = counts[0][model.at[0]]
        base = np.add.reduceat(np.log10(seen + 1) - math.log10(total + types + 1), block.starts[:-1])
        known = np.add.reduceat((seen > 0).astype(np.int64), block.starts[:-1])
        return pa.table(
            [table["id"], table["held_out"], pa.array(block.sizes), pa.array(known), pa.array(np.full(len(held), total, np.int64)),
             pa.array(base), pa.array(scores)],
            ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    schema = f"id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.groupBy("block").cogroup(answers.select("n", "part", "block", "counts").groupBy("block")).applyInArrow(score_block, schema)
