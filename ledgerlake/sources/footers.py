"""Schemas of all Parquet files of a folder, read from their footers in distributed tasks.

Spark takes a folder's schema from one file. Where another file lacks a column, its values
would silently read as NULL, so feeds are checked file by file.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

#: Metadata key of columns that no single type can read.
MIXED = "mixed"
#: Footers read by one task.
FILES_PER_TASK = 200
#: Storage schemes that Arrow knows under another name.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}
#: Types that Spark can read a column as whose files hold either of two number types.
_WIDER = {frozenset({"int", "bigint"}): T.LongType(), frozenset({"int", "double"}): T.DoubleType(),
          frozenset({"float", "double"}): T.DoubleType()}


def _footer_schema(uri: str) -> str:
    """The schema of one file as JSON of a Spark schema."""
    scheme, _, rest = uri.partition(":")
    files, path = FileSystem.from_uri(f"{_SCHEMES.get(scheme, scheme)}:{rest}")
    with files.open_input_file(path) as file:
        found = from_arrow_schema(pq.read_schema(file))
    return T.StructType([T.StructField(f.name, f.dataType) for f in found.fields]).json()


def file_schemas(df: DataFrame) -> list[T.StructType]:
    """The distinct schemas among the Parquet files that ``df`` reads."""
    files = df.inputFiles()
    if len(files) < 2:
        return [df.schema]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"schema": sorted(set(map(_footer_schema, batch["file"])))})

    spark = df.sparkSession
    tasks = -(-len(files) // FILES_PER_TASK)
    rows = (spark.createDataFrame([(f,) for f in files], "file string").repartition(tasks)
            .mapInPandas(read, "schema string").distinct().orderBy("schema").collect())
    return [T.StructType.fromJson(json.loads(r["schema"])) for r in rows]


def merged_schema(spark: SparkSession, path: str) -> T.StructType:
    """All columns of the files under ``path``, partition columns last.

    A column that files hold in different types gets the wider number type. Where there is none, Spark
    can't read the files as one table; the column is then marked MIXED and called a string.
    """
    df = spark.read.parquet(path)
    merged: dict[str, T.DataType] = {}
    mixed = set()
    for schema in file_schemas(df):
        for f in schema.fields:
            known = merged.setdefault(f.name, f.dataType)
            if known != f.dataType:
                pair = frozenset({known.simpleString(), f.dataType.simpleString()})
                merged[f.name] = _WIDER.get(pair, known if f.name in mixed else T.StringType())
                if pair not in _WIDER:
                    mixed.add(f.name)
    rest = [f for f in df.schema.fields if f.name not in merged]
    return T.StructType([T.StructField(n, T.StringType() if n in mixed else t, metadata={MIXED: n in mixed})
                         for n, t in merged.items()] + rest)
