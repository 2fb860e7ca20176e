"""Shared steps: column functions over Arrow batches, and checkpoints."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Rows turned into Python objects at a time, whatever the Arrow batch holds.
SLICE_ROWS = 512


def add_columns(df: DataFrame, inputs: list[str], outputs: str,
                function: Callable[..., list[list]]) -> DataFrame:
    """Add the columns ``outputs`` (DDL) that ``function`` derives from ``inputs``.

    ``function`` gets one list per input column and returns one list per output
    column. A column of ``df`` with the name of an output is replaced.
    """
    added = StructType.fromDDL(outputs)
    schema = StructType([f for f in df.schema.fields if f.name not in added.names] + added.fields)
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(start, SLICE_ROWS)
                results = function(*(batch.column(name).to_pylist() for name in inputs))
                derived = dict(zip(added.names, results, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(derived[f.name], types.field(f.name).type) if f.name in derived
                     else batch.column(f.name) for f in schema.fields], names=schema.names)

    return df.mapInArrow(run, schema)


def checkpoint_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    A session without ``spark.checkpoint.dir`` (a local one) gets a new folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(context.getConf().get("spark.checkpoint.dir", None)
                                 or tempfile.mkdtemp(prefix="checkpoint-"))
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to fold ``fold`` of ``folds``, by the CRC-32 of its key as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))
