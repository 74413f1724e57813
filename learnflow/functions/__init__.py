"""Column expressions (time, numbers, maps, text) used across the jobs."""

from learnflow.functions.columns import (
    day_end_text,
    day_of_millis,
    day_of_seconds,
    day_of_timestamp,
    day_start_text,
    emit_millis,
    overlay,
    read_decimal,
    read_whole,
    single,
)

__all__ = [
    "day_end_text",
    "day_of_millis",
    "day_of_seconds",
    "day_of_timestamp",
    "day_start_text",
    "emit_millis",
    "overlay",
    "read_decimal",
    "read_whole",
    "single",
]
