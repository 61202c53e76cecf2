"""Pass a bounded list of structs from one query to another as a single literal.

Spark serializes each struct to JSON and parses the list once, during plan optimization. This
preserves types exactly and takes one JVM call, regardless of how many values the structs contain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, to_json
from pyspark.sql.types import ArrayType, StructType

from shardfit.functions.scalar import ColumnOrName

_MICROSECOND_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def encode(struct_col: ColumnOrName) -> Column:
    """Serialize a struct to JSON that round-trips losslessly through :func:`decode`."""
    return to_json(struct_col, _MICROSECOND_FORMATS)


def decode(json_col: ColumnOrName, schema: StructType | ArrayType) -> Column:
    """Deserialize JSON produced by :func:`encode`."""
    return from_json(json_col, schema, _MICROSECOND_FORMATS)


def constant_array(encoded: Sequence[str], element: StructType) -> Column:
    """Build a constant array column from JSON-encoded structs."""
    return decode(lit(f"[{','.join(encoded)}]"), ArrayType(element))
