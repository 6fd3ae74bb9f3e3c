"""Declared-schema validation and value-based type inference for the raw feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.parsing import DECIMAL_PATTERN, ISO_DATE_PATTERN
from ledgerlake.sources.footers import file_schemas

PROBLEM_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("problem", T.StringType()),
    T.StructField("expected", T.StringType()),
    T.StructField("found", T.StringType()),
])


def schema_problems(table: str, found: T.StructType, declared: T.StructType
                    ) -> list[tuple[str, str, str, str | None, str | None]]:
    """Differences between a feed's schema and its declaration, matched by name.

    Problems are ``missing``, ``unexpected``, ``wrong_position`` (1-based positions) and
    ``wrong_type`` (simple type names).
    """
    have = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(found.fields)}
    want = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(declared.fields)}
    out: list[tuple[str, str, str, str | None, str | None]] = []
    for name, (pos, typ) in want.items():
        if name not in have:
            out.append((table, name, "missing", typ, None))
            continue
        hpos, htyp = have[name]
        if hpos != pos:
            out.append((table, name, "wrong_position", str(pos), str(hpos)))
        if htyp != typ:
            out.append((table, name, "wrong_type", typ, htyp))
    for name, (hpos, htyp) in have.items():
        if name not in want:
            out.append((table, name, "unexpected", None, htyp))
    return out


def feed_problems(table: str, feed: DataFrame, declared: T.StructType
                  ) -> list[tuple[str, str, str, str | None, str | None]]:
    """The distinct problems of all files of a feed."""
    found = [p for schema in file_schemas(feed) for p in schema_problems(table, schema, declared)]
    return list(dict.fromkeys(found))


def schema_check(spark: SparkSession, feeds: dict[str, DataFrame],
                 declared: dict[str, T.StructType]) -> DataFrame:
    """One row per problem over several feeds; an empty result means all feeds conform."""
    rows = []
    for name, df in feeds.items():
        rows.extend(feed_problems(name, df, declared[name]))
    return spark.createDataFrame(rows, PROBLEM_SCHEMA)


_INTEGER_PATTERN = r"^[+-]?[0-9]+$"
_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$"

# Candidate types from narrowest to widest; a text column takes the first type that every
# non-NULL value fits, as a CSV crawler does.
_CANDIDATES = ("boolean", "bigint", "double", "date", "timestamp")


_DIGITS = [str(d) for d in range(10)]


def _fits(col: F.Column, typ: str) -> F.Column:
    """Whether a text value fits ``typ``. Cheap first-character and length tests come
    first; codegen short-circuits ``AND``, so the regular expressions and casts only run on
    values that could fit."""
    first = F.substring(col, 1, 1)
    if typ == "boolean":
        return F.length(col).isin(4, 5) & F.lower(col).isin("true", "false")
    if typ == "bigint":
        return (first.isin(*_DIGITS, "+", "-") & col.rlike(_INTEGER_PATTERN)
                & col.try_cast("bigint").isNotNull())
    if typ == "double":
        return first.isin(*_DIGITS, "+", "-", ".") & col.rlike(DECIMAL_PATTERN)
    if typ == "date":
        return (first.isin(*_DIGITS) & (F.length(col) == 10) & col.rlike(ISO_DATE_PATTERN)
                & F.try_to_date(col, "yyyy-MM-dd").isNotNull())
    return (first.isin(*_DIGITS) & F.length(col).between(16, 29)
            & col.rlike(_TIMESTAMP_PATTERN) & col.try_cast("timestamp").isNotNull())


def infer_types(df: DataFrame, table: str) -> DataFrame:
    """Infer a type for every column of a feed from its values, in one distributed pass.

    The columns are unpivoted into (position, value) rows, so the candidate-type tests
    appear once in the generated code whatever the number of columns. Each text value
    becomes a bitmask of the candidate types it fits; a group-by on the column position
    (partially aggregated on every partition, so only a handful of rows per partition are
    shuffled) ANDs the masks, giving the types every non-NULL value fits, and the narrowest
    of those wins. Columns that are already typed keep their type. Output: table_name,
    column_name, position, declared_type, inferred_type, non_null_values.
    """
    fields = df.schema.fields
    names = F.array(*[F.lit(f.name) for f in fields])
    declared = F.array(*[F.lit(f.dataType.simpleString()) for f in fields])
    is_text = F.array(*[F.lit(isinstance(f.dataType, T.StringType)) for f in fields])
    cells = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.col(f"`{f.name}`").cast("string").alias("v"))
        for i, f in enumerate(fields)]))
    values = df.select(cells.alias("c")).select("c.position", "c.v")
    v = F.col("v")
    mask = reduce(lambda a, b: a.bitwiseOR(b), [
        F.when(_fits(v, typ), F.lit(1 << k)).otherwise(F.lit(0))
        for k, typ in enumerate(_CANDIDATES)])
    text_here = F.element_at(is_text, F.col("position"))
    stats = values.groupBy("position").agg(
        F.count(v).alias("non_null_values"),
        F.bit_and(F.when(v.isNotNull() & text_here, mask)).alias("m"))
    inferred = F.lit("string")
    for k, typ in reversed(list(enumerate(_CANDIDATES))):
        inferred = F.when(F.col("m").bitwiseAND(F.lit(1 << k)) != 0, F.lit(typ)).otherwise(inferred)
    declared_here = F.element_at(declared, F.col("position"))
    return stats.select(
        F.lit(table).alias("table_name"),
        F.element_at(names, F.col("position")).alias("column_name"),
        F.col("position").cast("int").alias("position"),
        declared_here.alias("declared_type"),
        F.when(F.element_at(is_text, F.col("position")), inferred)
        .otherwise(declared_here).alias("inferred_type"),
        "non_null_values")
