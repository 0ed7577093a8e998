"""Preparing the smaller side of a join."""

from pyspark.sql import DataFrame

from hazardlake.sources.scratch import checkpoint

MAX_BROADCAST_ROWS = 500_000


def choose_join_hint(row_count: int) -> str:
    """The join hint for a side with so many rows: broadcast up to the limit, shuffle beyond it."""
    return "broadcast" if row_count <= MAX_BROADCAST_ROWS else "merge"


def broadcast_if_small(entries: DataFrame) -> DataFrame:
    """A configuration-sized table, broadcast only after it has been counted."""
    return entries.hint(choose_join_hint(entries.count()))


def materialize_lookup(entries: DataFrame) -> DataFrame:
    """Like `as_lookup`, for entries that are costly to find: they are computed only once."""
    return broadcast_if_small(checkpoint(entries))


def skew_safe(per_key: DataFrame) -> DataFrame:
    """An aggregate that is about to be joined back to rows of which one key may have very many.

    Adaptive execution splits a hot join partition only if both sides come straight from a shuffle,
    and an aggregate on the join key does not. Reshuffling it also reveals its true size.
    """
    return per_key.hint("rebalance")
