"""Helpers shared by the corpus operators: stored intermediate tables and Arrow column functions."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.session import checkpoint_root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder of this run alone, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/isobar-runs/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps neither recompute it nor depend on the executors that made it.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(name: str = "text") -> F.Column:
    """The text column with null read as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def with_values(
    df: DataFrame,
    source: str,
    name: str,
    kind: T.DataType,
    make: Callable[[], Callable[[list], pa.Array | list]],
) -> DataFrame:
    """Add column ``name``, computed from column ``source`` in Arrow batches.

    ``make`` runs once per task and returns the function of a batch's values.
    A column that already has this name is replaced; all others pass through.
    """
    kept = [f for f in df.schema.fields if f.name != name]
    schema = T.StructType([*kept, T.StructField(name, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        values_of = make()
        arrow_kind = to_arrow_type(kind)
        for batch in batches:
            made = values_of(batch.column(source).to_pylist())
            if not isinstance(made, pa.Array):
                made = pa.array(made, arrow_kind)
            arrays = [batch.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*arrays, made], [*(f.name for f in kept), name])

    return df.mapInArrow(run, schema)
