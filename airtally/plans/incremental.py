"""Helpers for applying small incremental updates to large tables, shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from airtally.functions.totals import named_columns
from airtally.operators import skew
from airtally.operators.frames import sum_by
from airtally.sources.scratch import temporarily
from airtally.sources.tables import Table

# Upper limits on the id blocks collected to the driver and on the range predicates pushed down to a scan.
_ID_BLOCKS, _ID_RANGES = 4096, 32


def _id_ranges(incoming: DataFrame, key: str) -> tuple[list[tuple[int, int]], int]:
    """Return up to ``_ID_RANGES`` ranges covering all incoming ids, split at the widest gaps, and the id count."""
    aggregations = named_columns(low=f"min({key})", high=f"max({key})", ids="count(*)")
    for bits in (12, 22, 32, 52):
        blocks = sorted(
            incoming.groupBy(skew.id_block(key, bits))
            .agg(*aggregations)
            .take(_ID_BLOCKS + 1)
        )
        if len(blocks) <= _ID_BLOCKS:
            break
    splits_by_gap_desc = sorted(
        range(1, len(blocks)), key=lambda i: blocks[i - 1].high - blocks[i].low
    )
    index_ranges = (
        pairwise([0, *sorted(splits_by_gap_desc[: _ID_RANGES - 1]), len(blocks)])
        if blocks
        else ()
    )
    return [
        (blocks[start].low, blocks[end - 1].high) for start, end in index_ranges
    ], sum(block.ids for block in blocks)


def scan_candidate_matches(
    existing: DataFrame, incoming: DataFrame, key: str
) -> tuple[DataFrame, bool]:
    """Return the existing rows that may match an incoming id, and whether the incoming ids can be broadcast.

    The incoming id ranges are pushed down to the scan. Ids are sequential, so Parquet statistics let it
    skip most historical data. If the ids can be broadcast, a semi join selects exact matches without a shuffle.
    """
    ranges, id_count = _id_ranges(incoming, key)
    candidates = existing.where(
        " OR ".join(f"({key} >= {low} AND {key} <= {high})" for low, high in ranges)
        or "false"
    )
    if id_count > skew.BROADCAST_ROWS:
        return candidates, False
    return candidates.join(broadcast(incoming.select(key)), key, "left_semi"), True


def read_matches_for_join(
    table: Table,
    incoming: DataFrame,
    key: str,
    deduplicate: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read the table's candidate matches for a join with ``incoming``, adding a broadcast hint if they are few.

    If the table can contain duplicate ids, ``deduplicate`` must reduce the matches to one row per id.
    """
    if table.is_new():
        return deduplicate(table.read())
    matches, can_broadcast = scan_candidate_matches(table.read(), incoming, key)
    return broadcast(deduplicate(matches)) if can_broadcast else deduplicate(matches)


def anti_join_keys(df: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Anti join ``df`` on all columns of ``existing_keys``, broadcasting a small key set to avoid a shuffle."""
    return df.join(
        skew.broadcast_if_small(existing_keys), existing_keys.columns, "left_anti"
    )


def add_to_totals(
    table: Table, deltas: DataFrame, keys: Sequence[str], tag: str, keep: str = "true"
) -> None:
    """Add ``deltas`` to the totals in a partitioned table, rewriting only the affected partitions.

    ``deltas`` must have the table's columns and one row per key. Rows that fail the ``keep`` predicate are dropped.
    """
    if table.has_write(tag):
        return
    if table.is_new():
        table.replace(deltas.where(keep), tag)
        return
    with temporarily(deltas) as materialized:
        affected_partitions = table.partitions_of(materialized)
        totals = sum_by(table.read(affected_partitions).unionByName(materialized), keys)
        table.replace_partitions(totals.where(keep), affected_partitions, tag)
