"""Sessionization based on time slots, so that no task has to sort all events for one key.

A slot is as long as the inactivity gap that ends a session, so events in the same slot always share a session.
Events are pre-aggregated per slot, so the number of rows left to sort is bounded by the time range.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MICROSECOND = timedelta(microseconds=1)


def time_slot(timestamp: Column, gap: timedelta) -> Column:
    """Return the start of the slot containing ``timestamp``, in microseconds since the Unix epoch."""
    micros = F.unix_micros(timestamp)
    return micros - F.pmod(micros, F.lit(gap // _MICROSECOND))


def sessionize(slots: DataFrame, key_col: str, gap: timedelta) -> DataFrame:
    """Add ``session``, the session's first slot, to rows with ``slot``, ``started_at`` and ``ended_at``.

    A session starts when more than ``gap`` has passed since the key's previous event. A slot may have several rows.
    """
    window = Window.partitionBy(key_col).orderBy("started_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        F.unix_micros("started_at") - F.unix_micros(previous_end) <= gap // _MICROSECOND
    )
    session_start = F.when(is_same_session, None).otherwise(F.col("slot"))
    return slots.withColumn("session", session_start).withColumn(
        "session", F.max("session").over(window)
    )
