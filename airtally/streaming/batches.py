"""Apply micro-batch updates to tables with exactly-once semantics."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airtally.sources import files
from airtally.sources.tables import Database, Table

# A handler takes a micro-batch and the idempotency tag that its writes must use.
BatchHandler = Callable[[DataFrame, str], None]

# How often a stream compacts its appends, so that file listing and reads don't slow down over time.
BATCHES_PER_COMPACTION = 50


class StreamStateError(Exception):
    """Raised when a stream cannot resume from its table's existing state."""


def get_state_database(table: Table) -> Database:
    """Return the database of state tables for the stream that writes to ``table``.

    Like the checkpoint, it is stored in the table's directory, so that all are kept, moved or dropped together.
    """
    return Database(table.spark, f"{table.path}/state")


def get_or_create_stream_id(table: Table, parameters: Mapping[str, object]) -> str:
    """Return the id of the stream that writes to ``table``, persisting it with its parameters on first start."""
    metadata_path = f"{table.path}/_checkpoint/parameters"
    requested_params = {name: str(value) for name, value in parameters.items()}
    if not files.glob_paths(table.spark, metadata_path):
        if table.exists() or get_state_database(table).table_names():
            raise StreamStateError(
                f"{table.path} has rows but no checkpoint of its stream; drop the folder to rebuild it"
            )
        files.write_text_file(
            table.spark,
            metadata_path,
            json.dumps({"id": uuid.uuid4().hex[:12], "parameters": requested_params}),
        )
    metadata = json.loads(files.read_text_file(table.spark, metadata_path))
    if metadata["parameters"] != requested_params:
        raise StreamStateError(
            f"{table.path} was built with {metadata['parameters']}, not {requested_params}; drop the folder to rebuild it"
        )
    return metadata["id"]


def start_table_stream(
    tables: Sequence[Table],
    stream_df: DataFrame,
    batch_handler: BatchHandler,
    every: str | None,
    output_mode: str = "append",
    **parameters: object,
) -> StreamingQuery:
    """Start a query that updates ``tables`` from ``stream_df``. The first is the target; the rest hold state.

    ``every`` is the trigger interval, such as ``"15 minutes"``; without it, the query stops once caught up.
    On restart, Spark replays the unfinished batch with the same batch id, and therefore the same tag,
    so the tables skip writes that are already committed. ``parameters`` are the settings that the tables'
    contents depend on, and must match those of the first start.
    """
    stream_id = get_or_create_stream_id(tables[0], parameters)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for table in tables:
            table.remove_own_superseded()
            if batch_id and batch_id % BATCHES_PER_COMPACTION == 0:
                table.compact()
        batch_handler(batch_df, f"{stream_id}-batch{batch_id}")

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{tables[0].path}/_checkpoint").start()
