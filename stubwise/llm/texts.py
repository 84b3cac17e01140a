"""Column helpers shared by the corpus operators.

A *word* is a run of characters other than the six ASCII white-space
characters (space and U+0009 to U+000D); a null text has no words.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stubwise.session import ship_package

SPACE = " \t\n\x0b\f\r"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of this package together with its class, which
    workers may not have installed; read it there with :func:`shared`."""
    ship_package()
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


def shared(handle: Broadcast) -> Any:
    """The object behind :func:`share`, in a task."""
    return pickle.loads(handle.value)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the
    body (or a lambda inside it) refers to it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def without(text: Column, characters: str) -> Column:
    """The text without any of the given characters."""
    return F.translate(text, characters, "")


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold of a row: CRC-32 of its id as text, modulo ``folds``; a null
    id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))
