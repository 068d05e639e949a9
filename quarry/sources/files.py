"""File sources and sinks: delimited, JSON, lines, fixed width, archives,
external databases, and landed-file streams.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_delimited(spark: SparkSession, path: str, sep: str = ",", header: bool = True,
                   names: Sequence[str] | None = None, schema: StructType | str | None = None) -> DataFrame:
    """Comma, semicolon or tab files, with a header or supplied column names."""
    reader = spark.read.option("sep", sep).option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    return df.toDF(*names) if names else df


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None,
              multiline: bool = False) -> DataFrame:
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line with its file and a line number that follows the file order.

    Within a file, lines are numbered by split start offset and position in the
    split, so the numbering does not depend on how the file is split.
    """
    df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("mid"), F.col("value").alias("line"))
    from pyspark.sql import Window
    w = Window.partitionBy("file").orderBy("block", "mid")
    return df.select("file", F.row_number().over(w).cast("long").alias("line_no"), "line")


def fixed_width_fields(line: Column, spans: dict[str, tuple[int, int]]) -> list[Column]:
    """Fields at 1-based inclusive character ranges, surrounding spaces removed."""
    return [F.trim(F.substring(line, start, end - start + 1)).alias(name) for name, (start, end) in spans.items()]


def read_fixed_width(spark: SparkSession, path: str, spans: dict[str, tuple[int, int]]) -> DataFrame:
    return spark.read.text(path).select(*fixed_width_fields(F.col("value"), spans))


def read_archives(spark: SparkSession, glob: str, members: Sequence[str] | None = None) -> DataFrame:
    """Lines of the members of ``.tgz`` archives: (archive, member, line_no, line).

    Each archive is one binary row; a Python task opens it with the standard
    ``tarfile`` module and emits its lines with 1-based numbers.
    """
    wanted = set(members) if members else None

    def explode_archives(batches):
        import io
        import tarfile
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                with tarfile.open(fileobj=io.BytesIO(bytes(content)), mode="r:*") as tar:
                    for info in tar.getmembers():
                        name = os.path.basename(info.name)
                        if not info.isfile() or (wanted and name not in wanted):
                            continue
                        text = tar.extractfile(info).read().decode("utf-8")
                        lines = text.removesuffix("\n").split("\n") if text else []  # nothing else ends a line
                        rows += [(os.path.basename(path), name, i, line.removesuffix("\r")) for i, line in enumerate(lines, start=1)]
            yield pd.DataFrame(rows, columns=["archive", "member", "line_no", "line"])

    raw = spark.read.format("binaryFile").load(glob).select("path", "content")
    return raw.mapInPandas(explode_archives, "archive string, member string, line_no long, line string")


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True) -> None:
    df.write.mode("overwrite").option("sep", sep).option("header", header).csv(path)


def read_external(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                  column: str | None = None, lower: int | None = None, upper: int | None = None,
                  partitions: int = 8) -> DataFrame:
    """Read a table of another database over JDBC, split on a numeric column when given."""
    if column is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})


def write_external(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None,
                   batch_size: int = 10_000) -> None:
    """Append to or overwrite a table of another database, in batched inserts per partition."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a landing folder, or a single file as a one-file glob."""
    base = path.rstrip("/")
    if os.path.isfile(base) and not any(ch in base for ch in "*?["):
        return f"{base[:-1]}[{base[-1]}]"
    return base


def stream_files(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """New files under ``path`` as a stream; the schema comes from a batch read when not given."""
    if schema is None:
        schema = spark.read.format(fmt).load(path).schema
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(stream_path(path))


def ingest_responses(requests: DataFrame, fetch, schema: StructType | str, request_col: str = "request") -> DataFrame:
    """Call ``fetch(request) -> JSON text`` for every request row, in Python tasks, and parse the responses.

    The caller supplies ``fetch`` (an API client); calls run in parallel
    across partitions, and the JSON is parsed on the JVM side.
    """
    def call(batches):
        for pdf in batches:
            yield pd.DataFrame({request_col: pdf[request_col], "response": [fetch(r) for r in pdf[request_col]]})

    raw = requests.select(F.col(request_col).cast("string")).mapInPandas(
        call, f"{request_col} string, response string")
    return raw.select(request_col, F.from_json("response", schema).alias("record")).select(request_col, "record.*")
