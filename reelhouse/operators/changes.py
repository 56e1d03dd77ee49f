"""Change-feed operators: replay removal, winner selection and merging.

A title's state is decided by its newest change: greatest changed_at, ties
to the greatest change_id. Because "newest wins" is a max, applying a set of
changes is order-free and idempotent: the same winner comes out however the
feed is sliced into batches, replayed or delivered late. Merges therefore
keep deleted titles as tombstones, so an older event arriving after a
delete cannot bring the title back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import strip_ws
from reelhouse.operators.dedup import keep_first
from reelhouse.schema import CHANGE_PAYLOAD_COLUMNS

OPS = ("insert", "update", "delete")


def normalized_op(c: Column | str = "op") -> Column:
    """The change operation trimmed of white space and lower-cased."""
    return F.lower(strip_ws(c))


def distinct_changes(events: DataFrame) -> DataFrame:
    """One row per change_id; replayed deliveries are identical copies."""
    return events.dropDuplicates(["change_id"])


def valid_changes(events: DataFrame) -> DataFrame:
    """Events with a known operation and an identifier, op normalised."""
    return events.withColumn("op", normalized_op()).where(F.col("op").isin(*OPS) & F.col("show_id").isNotNull())


def newest_first() -> list[Column]:
    return [F.col("changed_at").desc(), F.col("change_id").desc()]


def winning_changes(events: DataFrame) -> DataFrame:
    """Per show_id the newest valid change, deletes included (tombstones).

    Replays need no separate pass: copies of the winning change are equal,
    so any of them serves. The partial group limit before the shuffle keeps
    one row per title per map task, so a title with a large share of the
    feed costs no more shuffle than any other.
    """
    return keep_first(valid_changes(events), ["show_id"], newest_first())


def merge_changes(state: DataFrame, events: DataFrame) -> DataFrame:
    """Fold ``events`` into ``state`` (a previous result of this function or
    of winning_changes). Idempotent: merging the same events again, or in a
    different split, gives the same state."""
    cols = state.columns
    return keep_first(state.unionByName(winning_changes(events).select(*cols)), ["show_id"], newest_first())


def live_titles(state: DataFrame) -> DataFrame:
    """The catalogue rows of a change state: winners that are not deletes."""
    return state.where(F.col("op") != "delete").select(
        "show_id", *CHANGE_PAYLOAD_COLUMNS, "changed_at", "change_id")


def as_of(events: DataFrame, moment: Column) -> DataFrame:
    """The events known at ``moment``: happened and received by then."""
    return events.where((F.col("changed_at") <= moment) & (F.col("received_at") <= moment))
