"""Per-device stream state: records wait until their order is final, then pass in (ts, seq) order.

Records of a device may arrive out of order. A window aggregate keeps them
until the watermark passes the end of their hour, when no earlier record can
arrive any more. Copies of one message share their text and so their time:
they meet in the same group, where the one with the lowest seq is kept, in
whatever order they came. :class:`InOrder` then takes the records of all hours
that are over at once. What a job remembers of a device (its first date, its
last heartbeat, its open visit) is value state, kept across restarts. Devices
share :data:`SHARES` state entries, since each call between Spark and Python
costs far more than a record: an entry is read and written once per
micro-batch for all its devices.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from operator import itemgetter

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

# Ship these classes to the Python workers by value, so the workers need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MILLIS_PER_HOUR = 3_600_000
MILLIS_PER_DAY = 24 * MILLIS_PER_HOUR
#: State entries that the keys are dealt over. Checkpoints depend on it.
SHARES = 1024
STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class InOrder(StatefulProcessor):
    """Hands each key's records to :meth:`take` in (ts, seq) order, when their hour is over.

    Subclasses name the input columns they need besides ``ts, seq`` in
    ``payload`` (a DDL string), what they remember of a key in ``memory``, and
    their result in ``output``, which begins with the ``key`` columns (text).
    """

    key: tuple[str, ...] = ("mid",)
    payload: str
    memory: str
    output: str

    def init(self, handle) -> None:
        self.handle = handle
        self.columns = ["ts", "seq", *self.key, *names(self.payload)]
        fields = [f"{column}: string" for column in self.key] + [field.replace(" ", ": ") for field in self.memory.split(", ")]
        self.remembered = handle.getValueState("remembered", f"keys array<struct<{', '.join(fields)}>>")
        self.row = Row(*names(self.output))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        before = self.recall()
        memories, width = dict(before), 2 + len(self.key)
        for record in sorted(self.records(rows), key=itemgetter(0, 1)):
            owner = record[2:width]
            memory, found = self.take(memories.get(owner), *record[:2], *record[width:])
            if memory is not None:
                memories[owner] = memory
            for result in found:
                yield self.row(*owner, *result)
        yield from self.end(before, memories, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        before = self.recall()
        yield from self.end(before, before, timerValues)

    def records(self, rows: Iterator[Row]) -> Iterator[tuple]:
        """The columns that the job needs, in the order of ``columns``."""
        pick = None
        for row in rows:
            pick = pick or itemgetter(*map(row.__fields__.index, self.columns))
            yield pick(row)

    def recall(self) -> dict[tuple, tuple]:
        """What is remembered of each key that shares the current entry."""
        kept, width = self.remembered.get(), len(self.key)
        return {tuple(entry[:width]): tuple(entry[width:]) for entry in kept[0]} if kept else {}

    def end(self, before: dict[tuple, tuple], memories: dict[tuple, tuple], timerValues) -> Iterator[Row]:
        """Keep what is to be remembered after all records so far."""
        until = timerValues.getCurrentWatermarkInMs() // MILLIS_PER_HOUR * MILLIS_PER_HOUR
        kept = {}
        for key, memory in memories.items():
            memory, found = self.rest(memory, until)
            if memory is not None:
                kept[key] = memory
            for result in found:
                yield self.row(*key, *result)
        if not kept:
            self.remembered.clear()
        elif kept != before:
            self.remembered.update(([(*key, *memory) for key, memory in kept.items()],))
        wake = min(filter(None, map(self.wake, kept.values())), default=None)
        if wake:
            self.handle.registerTimer(wake)

    def take(self, memory: tuple | None, ts: int, seq: int, *payload) -> tuple[tuple | None, list]:
        """What to remember after a record, and the results it gives."""
        raise NotImplementedError

    def rest(self, memory: tuple, until: int) -> tuple[tuple | None, list]:
        """The same after all records before a time."""
        return memory, []

    def wake(self, memory: tuple) -> int | None:
        """When :meth:`rest` has to look at a memory again, though no record comes."""
        return None

    def close(self) -> None:
        """Nothing is held open."""


class Repair(InOrder):
    """New-visitor repair: the first flagged record of a device fixes its first date."""

    payload = "is_new_sent string, value string"
    memory = "first_mark long"
    output = "mid string, seq long, ts long, is_new_sent string, is_new string, value string"

    def take(self, memory, ts, seq, sent, value):
        day = ts // MILLIS_PER_DAY
        if memory is None and sent in ("0", "1"):
            memory = (day if sent == "1" else day - 1,)
        is_new = sent if sent != "1" else "1" if memory[0] == day else "0"
        return memory, [(seq, ts, sent, is_new, value)]


class Plays(InOrder):
    """Play flags, by the rule of :func:`learnflow.operators.video.play_flags`."""

    payload = "video_id string, play_sec long, chapter_id string"
    memory = "armed boolean, video_id string, play_sec long"
    output = "mid string, seq long, ts long, video_id string, play_sec long, is_play int, chapter_id string"

    def __init__(self, threshold: int = 20):
        self.threshold = threshold

    def take(self, memory, ts, seq, video, seconds, chapter):
        armed, last_video, last_seconds = memory or (False, None, None)
        switched = armed and last_video != video and last_seconds <= self.threshold
        is_play = int(seconds > self.threshold or switched)
        return (armed or seconds > self.threshold, video, seconds), [(seq, ts, video, seconds, is_play, chapter)]


class Attempts(InOrder):
    """What each exam attempt adds to its course: time beyond the user's attempt before it, on whatever day that was."""

    key = ("course_id", "user_id")
    payload = "score_value double, duration_value double"
    memory = "duration_value double"
    output = "course_id string, user_id string, ts long, score_value double, duration_added double, is_first boolean"

    def take(self, memory, ts, seq, score, duration):
        return (duration,), [(ts, score, duration - (memory[0] if memory else 0.0), memory is None)]


class Visits(InOrder):
    """Visits of a device's session: runs of records less than ``gap`` ms apart, given once they are over."""

    key = ("mid", "sid")
    payload = "is_page boolean, page_id string, watch_sec long"
    memory = "start_ts long, end_ts long, pages long, entry_page string, exit_page string, watch_sec long"
    output = f"mid string, sid string, {memory}"

    def __init__(self, gap: int):
        self.gap = gap

    def take(self, memory, ts, seq, is_page, page, seconds):
        over = [memory] if memory and ts - memory[1] >= self.gap else []
        if over or not memory:
            memory = (ts, ts, 0, None, None, 0)
        start, _, pages, entry, last, watched = memory
        if is_page:
            pages, entry, last = pages + 1, entry if pages else page, page
        return (start, ts, pages, entry, last, watched + (seconds or 0)), over

    def rest(self, memory, until):
        return (None, [memory]) if until - memory[1] >= self.gap else (memory, [])

    def wake(self, memory):
        # The first full hour after which nothing can continue the visit.
        return -(-(memory[1] + self.gap) // MILLIS_PER_HOUR) * MILLIS_PER_HOUR


def names(fields: str) -> list[str]:
    """The column names of a DDL string."""
    return [field.split()[0] for field in fields.split(", ")]


def in_order(df: DataFrame, processor: InOrder) -> DataFrame:
    """Run a processor over a stream of records per key.

    ``df`` has the processor's key and columns, ``ts``, ``seq``, the watermarked
    ``event_time`` and ``text_key``, which copies of a record share. Timers
    need the RocksDB state store, which is set for the session.
    """
    df.sparkSession.conf.set(STORE, ROCKSDB)
    record = F.struct("seq", "ts", *names(processor.payload))
    waiting = df.groupBy(F.window("event_time", "1 hour"), *processor.key, "text_key").agg(F.min_by(record, "seq").alias("_record"))
    share = F.pmod(F.xxhash64(*processor.key), F.lit(SHARES)).alias("share")
    over = waiting.select(F.window_time("window").alias("event_time"), share, *processor.key, "_record.*")
    return over.groupBy("share").transformWithState(processor, processor.output, "append", "EventTime")
