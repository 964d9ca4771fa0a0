"""Tables that arrive as CSV files.

Columns are matched by header name, trimmed and in any case, never by position; files of one folder may order them differently.
Quoted texts come back unchanged, line breaks included, so one file is read by one task: large tables should come as many files.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atopica.functions.numbers import nan_to_null
from atopica.sources.tables import SCHEMAS

FORMAT = {"quote": '"', "escape": '"', "multiLine": True, "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Bytes that take about as long to read as a job takes to start.
LARGE_FILE = 4 << 20
JOBS_AT_ONCE = 8


def _lines(spark: SparkSession, files: str | list[str], names: list[str]) -> DataFrame:
    """The lines of text files as lists of column names; ``complete`` are those that hold all ``names``."""
    line = F.regexp_replace("value", r'^\x{FEFF}|["\r]', "")
    columns = F.transform(F.split(line, ","), lambda c: F.lower(F.trim(c)))
    complete = F.size(F.array_except(F.lit(names), "columns")) == 0
    return spark.read.text(files).select(F.col("_metadata.file_path").alias("file"), columns.alias("columns")).withColumn("complete", complete)


def header_orders(spark: SparkSession, path: str, names: list[str]) -> dict[tuple[str, ...], list[str]]:
    """The files below ``path`` by the order of their columns. A header is a file's first line that holds all ``names``;
    files without one stand under ``()``.

    A large file is read up to its header only, by a job of its own. Small files are read together, as a job for each would cost more.
    """
    found = spark.read.format("binaryFile").load(path).select("path", "length").collect()
    small, large = [r.path for r in found if r.length < LARGE_FILE], [r.path for r in found if r.length >= LARGE_FILE]

    def header(file: str) -> tuple[str, list[str] | None]:
        first = _lines(spark, file, names).where("complete").select("columns").first()
        return file, first and first["columns"]

    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        headers = list(pool.map(inheritable_thread_target(spark)(header), large))
    if small:
        lines = _lines(spark, small, names).withColumn("at", F.monotonically_increasing_id())
        firsts = lines.groupBy("file").agg(F.min_by("columns", F.when(F.col("complete"), F.col("at")))).collect()
        # Spark gives the paths of rows in URL form.
        headers += [(unquote(file), columns) for file, columns in firsts]
    orders: dict[tuple[str, ...], list[str]] = {}
    for file, columns in headers:
        orders.setdefault(tuple(columns or ()), []).append(file)
    return orders


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The CSV files at ``path`` with the columns and types of ``table``. Empty texts, missing numbers and NaN are null.

    A file that lacks a column of the table raises an error, as does a value that does not fit its type.
    """
    fields = SCHEMAS[table].fields
    names = [f.name.lower() for f in fields]
    orders = header_orders(spark, path, names)
    if () in orders or not orders:
        raise ValueError(f"{orders[()][0] if orders else path}: the header lacks columns of {table}")
    whole = None
    for columns, files in orders.items():
        places = {c: f"c{i}" for i, c in enumerate(columns)}
        if len(places) < len(columns):
            raise ValueError(f"{files[0]}: a column name stands twice in the header")
        schema = ", ".join(f"{c} string" for c in places.values())
        rows = spark.read.options(**FORMAT).csv(files, schema=schema, header=True)
        typed = rows.select(*[F.nullif(F.col(places[n]), F.lit("")).cast(f.dataType).alias(f.name) for n, f in zip(names, fields)])
        whole = typed if whole is None else whole.unionByName(typed)
    return whole.withColumns({f.name: nan_to_null(f.name) for f in fields if f.dataType.typeName() == "double"})
