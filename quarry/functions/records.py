"""Flat columns from JSON texts."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, StructType, VariantType


def merged_schema(df: DataFrame, col: str) -> StructType:
    """One schema for the JSON objects of all rows, whichever fields each of them has. Takes one pass over the texts.

    A field that is an object in some rows and a plain value in others is a VARIANT.
    """
    objects = df.select(F.try_parse_json(col).alias("record")).where(F.expr("schema_of_variant(record) LIKE 'OBJECT<%'"))
    found = objects.agg(F.schema_of_variant_agg("record")).first()[0]
    schema = DataType.fromDDL(re.sub(r"(^|: |<)OBJECT<", r"\1STRUCT<", found)) if found.startswith("OBJECT<") else None
    return schema if isinstance(schema, StructType) else StructType()


def _leaves(schema: StructType, path: tuple[str, ...] = ()) -> Iterator[tuple[tuple[str, ...], DataType]]:
    for field in schema:
        if isinstance(field.dataType, StructType) and len(field.dataType):
            yield from _leaves(field.dataType, (*path, field.name))
        else:
            yield (*path, field.name), field.dataType


def _step(name: str) -> str:
    return f'["{name}"]' if "'" in name else f"['{name}']"


def flatten_json(df: DataFrame, col: str, schema: StructType | None = None, separator: str = ".") -> DataFrame:
    """Replace the JSON texts in ``col`` by a column for each nested field, named by its path, as in ``pizza.size``.

    ``schema`` defaults to merged_schema(). Fields that a text lacks are NULL, and so are all of
    them for NULL, for texts that aren't JSON, and for JSON that isn't an object. Arrays stay
    arrays. Fields of mixed kinds come as JSON text. A path that is also the name of another
    column of ``df`` is an error.
    """
    def leaf(path: tuple[str, ...], kind: DataType):
        wanted = "string" if isinstance(kind, (NullType, VariantType, StructType)) else kind.simpleString().replace("void", "string")
        return F.try_variant_get("__record", "$" + "".join(map(_step, path)), wanted).alias(separator.join(path))

    kept = [F.col(f"`{c}`") for c in df.columns if c != col]
    leaves = list(_leaves(schema or merged_schema(df, col)))
    if clash := {separator.join(path) for path, _ in leaves} & {c for c in df.columns if c != col}:
        raise ValueError(f"columns {sorted(clash)} exist already")
    return df.withColumn("__record", F.try_parse_json(col)).select(*kept, *(leaf(path, kind) for path, kind in leaves))
