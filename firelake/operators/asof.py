"""As-of joins: the last event at or before each row's own time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def _slot(time: str, hours: int) -> Column:
    return F.floor(F.unix_micros(F.col(time)) / F.lit(hours * 3_600_000_000))


def latest_before(
    df: DataFrame, events: DataFrame, key: str, time: str, event_time: str, order: str, columns: Sequence[str], hours: int = 24
) -> DataFrame:
    """Add ``event_time``, ``order`` and ``columns`` of the last event of the same ``key`` at or before ``time``.

    Events of one time are ranked by ``order``, which must be unique in a key. Rows without such an
    event stay, with nulls. Time is cut into slots of ``hours``. Each slot of a key that a row
    falls in gets a short list, of its own events and the last one before it, so that every row
    finds its event there. The rows are joined once, by key and slot, and never sorted; what
    grows with a key's history is only one row per slot. ``df`` is read twice.
    """
    event = F.struct(event_time, order, *columns)
    own = events.groupBy(key, _slot(event_time, hours).alias("_slot")).agg(F.collect_list(event).alias("_own"), F.max(event).alias("_last"))
    slots = df.select(key, _slot(time, hours).alias("_slot")).distinct().join(own, [key, "_slot"], "full")
    earlier = Window.partitionBy(key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select(key, "_slot", F.concat(
        F.coalesce("_own", F.array()), F.array(F.last("_last", ignorenulls=True).over(earlier))).alias("_events"))
    started = F.filter("_events", lambda e: e[event_time] <= F.col(time))
    found = df.withColumn("_slot", _slot(time, hours)).join(slots, [key, "_slot"], "left").withColumn("_event", F.array_max(started))
    return found.select(*df.columns, *[F.col("_event")[c].alias(c) for c in (event_time, order, *columns)])
