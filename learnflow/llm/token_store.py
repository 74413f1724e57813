"""Token ids of a corpus in binary shards, with keyed access through a minimal perfect hash.

A store is a folder of shard files; a shard file is a row of segments. A
segment holds consecutive documents in ascending key order:

* a header: magic, documents, distinct keys, hash buckets, bytes per id, ids;
* the keys and the position of each document's first id;
* the hash index: a displacement per bucket, and per slot a fingerprint of
  the key and the row of its first document;
* the raw ids of all documents, each closed by the end id.

A small table, ``_places``, tells which file may hold a key. A lookup opens
that file alone and hashes the key to a bucket; the bucket's displacement leads
to one slot, and the slot's fingerprint tells whether the key is there at all.
Everything is written and read by Spark, so a store can lie wherever Spark can
write; a lost task is simply run again.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnflow.llm.common import in_slices

MAGIC = b"TOKSEG01"
HEADER = struct.Struct("<8sQQQQQ")
NO_KEY = -(1 << 63)  # stands for a null key
KEYS_PER_BUCKET = 4
PIECES_KEPT = 400_000
PLACES = "file string, low long, high long"  # a segment in the file holds keys from low to high
# Marks that form one unit of the tokenizer where they follow a word.
MARKS = ".,!%$&*#|"
# Letters up to here are letters to every Unicode version a tokenizer may use.
PLAIN_LETTERS = "ɏ"


# --- encoding -------------------------------------------------------------


def _byte_letters() -> dict[int, str]:
    """The letters by which byte-level vocabularies spell bytes: printable Latin-1 as is, others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer file, remembering the ids of pieces it has seen.

    Such tokenizers never merge across the start of a space that follows a
    non-space, so a text can be cut there and its pieces encoded one by one
    with the same result. Ids come as little-endian bytes.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.letters = _byte_letters()
        self.first, self.later = _Pieces(self, ""), _Pieces(self, " ")
        self.id_bytes = [np.array([i], self.kind).tobytes() for i in range(self.tokenizer.get_vocab_size())]

    def whole(self, text: str) -> bytes:
        """Ids of a text, as the tokenizer gives them."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def word(self, word: str) -> bytes:
        """Ids of letters after at most one space: a single unit, so the tokenizer's model can be asked directly."""
        spelled = word.replace(" ", "Ġ") if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
        return b"".join([self.id_bytes[token.id] for token in self.tokenizer.model.tokenize(spelled)])

    def __call__(self, text: str | None) -> bytes:
        """Ids of a whole text; none for null or an empty text."""
        if not text:
            return b""
        if any(token in text for token in self.special):  # these count before any cut
            return self.whole(text)
        start, *rest = text.split(" ")
        try:
            return self.first[start] + b"".join(map(self.later.__getitem__, rest))
        except TypeError:  # a space before white space: a cut could fall inside a run of it
            return self.whole(text)


class _Pieces(dict):
    """Ids of pieces that follow ``prefix``, None for those at which a text can't be cut.

    Holds two generations of limited size; a piece of the older one moves to
    the younger when it is met again, so frequent pieces stay.
    """

    def __init__(self, encoder: Encoder, prefix: str):
        self.encoder, self.prefix, self.older = encoder, prefix, {}

    def __missing__(self, piece: str) -> bytes | None:
        if len(self) > PIECES_KEPT:
            self.older = dict(self)
            self.clear()
        ids = self[piece] = self.older.pop(piece, None) or self.encode(piece)
        return ids

    def encode(self, piece: str) -> bytes | None:
        if self.prefix and (not piece or piece[0].isspace()):
            return None
        line, end, rest = piece.partition("\n")
        if line and rest and not line[-1].isspace() and not rest[0].isspace():  # a single line end is a unit
            return self.encode(line) + self.encoder.first[end] + self.encoder.first[rest]
        word = piece.rstrip(MARKS)
        if word.isalpha() and (word.isascii() or max(word) <= PLAIN_LETTERS):
            marks = piece[len(word):]
            ids = (len(marks) and (self.get(word) or self.older.get(word))) or self.encoder.word(self.prefix + word)
            return ids + self.encoder.first[marks] if marks else ids
        text = self.prefix + piece
        return self.encoder.whole(text) if text else b""


_encoders: dict[str, Encoder] = {}


def encoder(tokenizer_file: str) -> Encoder:
    """The encoder of a file, one per Python process."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = Encoder(tokenizer_file)
    return _encoders[tokenizer_file]


def forget_encoders() -> None:
    """Free the encoders of this process with all remembered pieces, since Spark uses its Python workers again."""
    _encoders.clear()


# --- the hash index -------------------------------------------------------


def _mix(keys: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    """Well-spread 64-bit hashes of keys."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15) * (np.atleast_1d(seed).astype(np.uint64) + np.uint64(1))
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def build_index(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Displacements and slots that map distinct ``keys`` one to one onto ``range(len(keys))``.

    Buckets of keys are placed from the largest to the smallest: each tries
    displacements until all its keys fall on free slots. A bucket of one key
    names a free slot directly, as a negative displacement.
    """
    n = len(keys)
    buckets = -(-n // KEYS_PER_BUCKET)
    moves, slots, free = np.zeros(buckets, np.int32), np.zeros(n, np.int64), np.ones(n, bool)
    if not n:
        return moves, slots
    bucket = _mix(keys, 0) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    single = []
    for b in np.argsort(-np.diff(edges), kind="stable"):
        members = order[edges[b] : edges[b + 1]]
        if len(members) == 1:
            single.append((b, members[0]))
        elif len(members):
            low = 1
            while True:
                tries = (_mix(keys[members][None, :], np.arange(low, low + 64)[:, None]) % np.uint64(n)).astype(np.int64)
                fits = free[tries].all(1)
                for k in np.flatnonzero(fits):
                    if len(set(tries[k].tolist())) == len(members):
                        break
                else:
                    low += 64
                    continue
                break
            moves[b], slots[members], free[tries[k]] = low + k, tries[k], False
    for (b, member), slot in zip(single, np.flatnonzero(free)):
        moves[b], slots[member] = -slot - 1, slot
    return moves, slots


def find_slots(keys: np.ndarray, moves: np.ndarray, n: int) -> np.ndarray:
    """The slot that each key would have in an index over ``n`` keys."""
    move = moves[(_mix(keys, 0) % np.uint64(len(moves))).astype(np.int64)].astype(np.int64)
    return np.where(move < 0, -move - 1, (_mix(keys, np.maximum(move, 0)) % np.uint64(n)).astype(np.int64))


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, 1 << 32) >> np.uint64(32)).astype(np.uint32)


# --- segments -------------------------------------------------------------


def pack(keys: list[int | None], texts: list[bytes], kind: np.dtype, end_id: int) -> bytes:
    """One segment from keys in ascending order (null first) and the ids of their documents."""
    key = np.array([NO_KEY if k is None else k for k in keys], np.int64)
    size = np.array([len(x) for x in texts], np.int64) // kind.itemsize + 1
    starts = np.r_[0, np.cumsum(size)]
    distinct, row = np.unique(key, return_index=True)
    moves, slots = build_index(distinct)
    marks, rows = np.zeros(len(distinct), np.uint32), np.zeros(len(distinct), np.uint32)
    marks[slots], rows[slots] = _fingerprints(distinct), row
    end = np.array([end_id], kind).tobytes()
    head = HEADER.pack(MAGIC, len(key), len(distinct), len(moves), kind.itemsize, int(starts[-1]))
    return b"".join([head, key.tobytes(), starts.tobytes(), moves.tobytes(), marks.tobytes(), rows.tobytes(), end.join([*texts, b""])])


class Segment:
    """One segment of a shard file, read in place."""

    def __init__(self, data: memoryview):
        magic, self.documents, distinct, buckets, width, self.tokens = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token segment")
        at = HEADER.size

        def take(kind: str, n: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(data, kind, n, at)
            at += found.nbytes
            return found

        self.keys, self.starts = take("<i8", self.documents), take("<i8", self.documents + 1)
        self.moves, self.marks, self.rows = take("<i4", buckets), take("<u4", distinct), take("<u4", distinct)
        self.ids = take(f"<u{width}", self.tokens)
        self.length = at

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of the first document of each key, -1 where the index has no such fingerprint."""
        if not len(self.marks):
            return np.full(len(keys), -1, np.int64)
        slot = find_slots(keys, self.moves, len(self.marks))
        return np.where(self.marks[slot] == _fingerprints(keys), self.rows[slot].astype(np.int64), -1)

    def document(self, row: int) -> np.ndarray:
        """Ids of a document, the end id included."""
        return self.ids[self.starts[row] : self.starts[row + 1]]


def segments(content: bytes) -> Iterator[Segment]:
    """The segments of a shard file; Spark's writer puts a line end after each."""
    data = memoryview(content)
    while len(data):
        segment = Segment(data)
        yield segment
        data = data[segment.length + 1 :]


# --- stores ---------------------------------------------------------------


def write_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    segment_ids: int = 2_000_000,
    segments_per_file: int = 4,
) -> None:
    """Encode all documents and write them to a new store at ``path`` in ascending id order.

    Null texts count as empty: the end id alone. Null ids come first. Rows
    that share an id lie side by side, and a lookup finds all of them. An
    empty table gives a store without segments. The tokenizer file must be
    readable on every executor.
    """

    def run(batches):
        encode = encoder(tokenizer_file)
        keys, texts, size = [], [], 0
        for batch in in_slices(batches):
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode(text)
                keys.append(key)
                texts.append(ids)
                size += len(ids) // encode.kind.itemsize + 1
                if size >= segment_ids:
                    yield pa.RecordBatch.from_arrays([pa.array([pack(keys, texts, encode.kind, end_id)], pa.binary())], ["segment"])
                    keys, texts, size = [], [], 0
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array([pack(keys, texts, encode.kind, end_id)], pa.binary())], ["segment"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    packed = ordered.mapInArrow(run, "segment binary").select(F.col("segment").cast("string"))
    packed.write.option("maxRecordsPerFile", segments_per_file).option("lineSep", "\n").text(path)

    def ranges(batches):
        forget_encoders()  # the texts are encoded by now
        for batch in batches:
            ends = [(file, s.keys[0], s.keys[-1]) for file, content in zip(batch.column(0).to_pylist(), batch.column(1))
                    for s in segments(content.as_buffer())]
            file, low, high = zip(*ends) if ends else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(file, pa.string()), pa.array(low, pa.int64()), pa.array(high, pa.int64())], ["file", "low", "high"])

    _files(docs.sparkSession, path).mapInArrow(ranges, PLACES).write.parquet(f"{path}/_places")


def _files(spark: SparkSession, path: str) -> DataFrame:
    """``(file, content)`` of the shard files; file names sort in id order."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return found.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: ``(id, file, segment, row, local_start, n_tokens, ids_crc32)``.

    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit numbers.
    Each document is found through the hash index, not by its place in the
    file.
    """

    def run(batches):
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                for k, segment in enumerate(segments(content.as_buffer())):
                    first = segment.find(segment.keys)
                    if (first < 0).any() or (segment.keys[first] != segment.keys).any():
                        raise ValueError(f"{file}: the index of segment {k} is damaged")
                    # Documents that share a key follow its first one.
                    rows = first + np.arange(segment.documents) - np.searchsorted(segment.keys, segment.keys)
                    wide = segment.ids.astype("<u4")
                    starts = segment.starts
                    sums = [zlib.crc32(wide[starts[r] : starts[r + 1]]) for r in rows.tolist()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(segment.keys, mask=segment.keys == NO_KEY), pa.array([file] * len(rows)),
                         pa.array(np.full(len(rows), k, np.int32)), pa.array(rows), pa.array(starts[rows]), pa.array(np.diff(starts)[rows]),
                         pa.array(sums, pa.int64())],
                        ["id", "file", "segment", "row", "local_start", "n_tokens", "ids_crc32"],
                    )

    return _files(spark, path).mapInArrow(run, "id long, file string, segment int, row long, local_start long, n_tokens long, ids_crc32 long")


def files_holding(spark: SparkSession, path: str, keys: Iterable[int]) -> list[str]:
    """The shard files whose range of keys takes in any of the given ones."""
    asked = F.array(*[F.lit(int(k)) for k in keys]).cast("array<long>")
    places = spark.read.schema(PLACES).parquet(f"{path}/_places")
    places = places.where(F.exists(asked, lambda k: (k >= F.col("low")) & (k <= F.col("high"))))
    return [f"{path}/{r.file}" for r in places.select("file").distinct().collect()]


def fetch(spark: SparkSession, path: str, keys: Iterable[int]) -> DataFrame:
    """``(id, ids)`` of the documents with the given keys; only the files that may hold them are opened."""
    wanted = np.unique(np.array(list(keys), np.int64))
    files = files_holding(spark, path, wanted)
    if not files:
        return spark.createDataFrame([], "id long, ids array<long>")

    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                for segment in segments(content.as_buffer()):
                    found_keys, found = [], []
                    for key, row in zip(wanted.tolist(), segment.find(wanted).tolist()):
                        while 0 <= row < segment.documents and segment.keys[row] == key:
                            found_keys.append(key)
                            found.append(segment.document(row).astype(np.int64).tolist())
                            row += 1
                    yield pa.RecordBatch.from_arrays([pa.array(found_keys, pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["id", "ids"])

    return spark.read.format("binaryFile").load(files).select("content").mapInArrow(run, "id long, ids array<long>")


def with_starts(found: DataFrame) -> DataFrame:
    """Add ``start`` to documents of :func:`read_store`: the number of ids in the store before each."""
    place = ["file", "segment"]
    sizes = found.groupBy(*place).agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*place, F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return found.join(sizes, place).withColumn("start", F.col("base") + F.col("local_start")).drop("base", "local_start")
