"""Expressions over one stream record."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# First hashtags that mark a record as being about the outbreak (exact case).
TOPIC_TAGS = ("coronavirus", "Coronavirus", "COVID19")

_HOUR_MS = 3_600_000


def first_tag() -> Column:
    """Text of the record's first hashtag; null for a null or empty tag list.

    ``get`` returns null past the end of the array, where ``[0]`` would raise
    under ANSI mode.
    """
    return F.get(F.col("entities.hashtags.text"), 0)


def hashtag_texts() -> Column:
    """All hashtag texts of a record, in order, nulls kept (null when absent)."""
    return F.col("entities.hashtags.text")


def full_text() -> Column:
    """Long-form text when the post was truncated, else the short text."""
    return F.coalesce(F.col("extended_tweet.full_text"), F.col("text"))


def epoch_ms(col: str | Column = "timestamp_ms") -> Column:
    """Epoch milliseconds held as text, as a bigint; null when not a number."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("bigint")


def millis_to_timestamp(ms: Column) -> Column:
    """UTC instant of an epoch-millisecond bigint."""
    return F.timestamp_millis(ms)


def event_time(col: str | Column = "timestamp_ms") -> Column:
    """UTC instant the post was created, from its epoch-millisecond text."""
    return millis_to_timestamp(epoch_ms(col))


def day_of_epoch_ms(ms: Column) -> Column:
    """UTC date of an epoch-millisecond instant; null when it is out of range."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).try_cast("int"))


def hour_of_epoch_ms(ms: Column) -> Column:
    """Start of the UTC hour holding an epoch-millisecond instant.

    Done in integer arithmetic so that the result does not depend on the
    session time zone.
    """
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(_HOUR_MS)))


def record_kind() -> Column:
    """'post', 'delete', 'limit' or 'other' for one stream record."""
    return (F.when(F.col("id").isNotNull(), F.lit("post"))
            .when(F.col("delete").isNotNull(), F.lit("delete"))
            .when(F.col("limit").isNotNull(), F.lit("limit"))
            .otherwise(F.lit("other")))
