"""Column expressions shared by the analyses.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from plover.functions.records import (
    TOPIC_TAGS,
    day_of_epoch_ms,
    epoch_ms,
    event_time,
    first_tag,
    full_text,
    hashtag_texts,
    hour_of_epoch_ms,
    millis_to_timestamp,
    record_kind,
)
from plover.functions.geo import grid_cell, mercator_x, mercator_y
from plover.functions.numeric import share_pct

__all__ = [
    "TOPIC_TAGS", "day_of_epoch_ms", "epoch_ms", "event_time", "first_tag", "full_text", "hashtag_texts",
    "hour_of_epoch_ms", "millis_to_timestamp", "record_kind",
     "grid_cell", "mercator_x",
    "mercator_y", "share_pct",
]
