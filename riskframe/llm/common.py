"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from riskframe.session import checkpoint_root, ship_package

# ASCII capitals to small letters; other bytes of UTF-8 text stay as they are.
ASCII_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

# Rows handed to a Python function at once, so that long texts of a large Arrow
# batch are not all held as Python objects.
SLICE_ROWS = 512


def map_columns(df: DataFrame, function: Callable[..., dict[str, list]], schema: str) -> DataFrame:
    """Apply ``function`` to slices of rows, Arrow-batched, without a shuffle.

    ``function`` takes one list per column of ``df``, in order, and returns one
    list per field of ``schema`` (any number of rows).
    """
    ship_package(df.sparkSession)
    fields: StructType = _parse_datatype_string(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(fields)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                out = function(*(c.to_pylist() for c in part.columns))
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, fields)


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder name below the folder that all executors share."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps start
    from the files, also after executors are lost."""
    path = shared_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
