"""Readers for the exports, each with a declared schema.

Exports arrive as Parquet (the default), JSON record pages or CSV.  Every
reader takes the schema from :mod:`civitas.sources.schemas`, so column order
and types never depend on inference, and Spark pushes filters and column
pruning into the scan.
"""

from __future__ import annotations

import csv
import posixpath
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from civitas.sources.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (a file or a folder of parts)."""
    return posixpath.join(root.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read Parquet table ``name`` under ``root`` with its declared schema; a missing column is an error."""
    schema, path = schema or TABLE_SCHEMAS[name], table_path(root, name)
    require_columns(spark.read.parquet(path).columns, schema, path)
    return spark.read.schema(schema).parquet(path)


def require_columns(have: list[str], schema: StructType, what: str) -> None:
    missing = [c for c in schema.fieldNames() if c not in have]
    if missing:
        raise ValueError(f"{what}: missing columns: {', '.join(missing)}")


def read_lookup(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a lookup table as :func:`read_table` does; a column of another type than declared is an error too."""
    path = table_path(root, name)
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema}
    wrong = [f"{f.name} is {found[f.name].simpleString()}, not {f.dataType.simpleString()}" for f in TABLE_SCHEMAS[name] if f.name in found and found[f.name] != f.dataType]
    if wrong:
        raise ValueError(f"{path}: wrong types: {', '.join(wrong)}")
    return read_table(spark, root, name)


def read_json_pages(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Records of exported pages, each file one JSON array, and the pages set aside.

    The portal sends every value as text, so all fields are read as text under
    the names of ``schema``; a field that a record or a whole page lacks is NULL.
    A page that isn't one valid JSON array gives no records at all: the second
    table has its ``page`` (the file) and its ``content``.  A page is read whole,
    so its size bounds the memory that a task needs.
    """
    pages = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("page"), F.col("value").alias("content"))
    # As the only item of another array, so that nothing can stand before or behind the page's own.
    alone = F.json_array_length(F.concat(F.lit("["), F.col("content"), F.lit("]"))) == 1
    sound = F.coalesce(alone & F.json_array_length("content").isNotNull(), F.lit(False))
    text = StructType([StructField(c, StringType()) for c in schema.fieldNames()])
    records = pages.where(sound).select(F.inline(F.from_json("content", ArrayType(text))))
    return records, pages.where(~sound)


def header_key(name: str) -> str:
    """A column name without what may differ between headers: case, blanks and underscores."""
    return "".join(name.lstrip("\ufeff").replace("_", " ").split()).lower()


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files by the names in each file's own header.

    Columns may stand in any order, which can differ between files; case, blanks
    and underscores in headers don't matter, and columns that ``schema`` doesn't
    name are left out.  A file that lacks a column is an error that names it.
    Quoted fields can hold separators, quotes and line breaks.  Empty fields are
    NULL, and so are those that don't read as their declared type.

    The first lines of all files are found in one pass, and files with the same
    header are read together.
    """
    # The id grows with the order of lines in a file's first block.
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("line"))
    first = lines.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "line").alias("header"))
    files: dict[str, list[str]] = {}
    for file, header in first.collect():
        files.setdefault(header, []).append(unquote(file))
    tables = []
    for header, paths in files.items():
        names = [header_key(name) for name in next(csv.reader([header]))]
        missing = [c for c in schema.fieldNames() if header_key(c) not in names]
        if missing:
            raise ValueError(f"{paths[0]}: missing columns: {', '.join(missing)}")
        by_place = StructType([StructField(f"c{i}", StringType()) for i in range(len(names))])
        text = spark.read.schema(by_place).csv(paths, header=True, multiLine=True, escape='"')
        tables.append(text.select(*[F.nullif(F.col(f"c{names.index(header_key(f.name))}"), F.lit("")).try_cast(f.dataType).alias(f.name) for f in schema.fields]))
    return reduce(DataFrame.union, tables) if tables else spark.createDataFrame([], schema)
