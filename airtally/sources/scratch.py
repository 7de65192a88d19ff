"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from airtally.sources import files


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session, whose tasks all see the same disk, gets a temporary folder if there is none.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airtally-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/airtally/{prefix}-{uuid.uuid4().hex}"


def list_scratch_directories(spark: SparkSession) -> list[str]:
    """List the directories of intermediate results left under the scratch root by any run."""
    return files.glob_paths(spark, f"{get_scratch_root(spark)}/airtally/rows-*")


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. The files are kept because lazy results depend on them."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "rows"))


@contextmanager
def temporarily(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the ``with`` block exits."""
    scratch_dir = new_scratch_path(rows.sparkSession, "rows")
    files.register_owned_directory(rows.sparkSession, scratch_dir)
    try:
        yield _write_and_reload(rows, scratch_dir)
    finally:
        files.remove_if_owned(rows.sparkSession, scratch_dir)
