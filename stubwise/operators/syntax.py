"""Corpus-wide syntax facts: one Arrow-batched parse pass over decoded texts."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stubwise.functions import syntax_facts
from stubwise.session import materialize, ship_package

FACT_FIELDS = [
    T.StructField("node_id", T.IntegerType()),
    T.StructField("parent_id", T.IntegerType()),
    T.StructField("field", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("lineno", T.IntegerType()),
    T.StructField("def_ids", T.ArrayType(T.IntegerType())),
    T.StructField("parse_status", T.StringType()),
]
SYNTAX_SCHEMA = T.StructType([T.StructField("repo", T.StringType()),
                              T.StructField("path", T.StringType())] + FACT_FIELDS)

_FACT_ARROW = [
    ("node_id", pa.int32()), ("parent_id", pa.int32()), ("field", pa.string()),
    ("kind", pa.string()), ("name", pa.string()), ("qualifier", pa.string()),
    ("level", pa.int32()), ("lineno", pa.int32()), ("def_ids", pa.list_(pa.int32())),
    ("parse_status", pa.string()),
]

# Output batches are cut at this many rows, because one large file can
# produce many thousands of fact rows.
OUTPUT_BATCH_ROWS = 16384


def _flattener(key_schema: pa.Schema, facts_of: Callable[[str], list[tuple]]):
    """mapInArrow function: key columns + text in, key columns + facts out."""
    out_schema = pa.schema(list(key_schema) + _FACT_ARROW)
    keys = key_schema.names

    def flatten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cols: dict[str, list] = {name: [] for name in out_schema.names}

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(cols[n], type=out_schema.field(n).type) for n in out_schema.names],
                schema=out_schema)
            for values in cols.values():
                values.clear()
            return batch

        for batch in batches:
            key_values = [batch.column(k).to_pylist() for k in keys]
            texts = batch.column("text").to_pylist()
            for i, text in enumerate(texts):
                # Trees have no cycles; looking for some takes a third of the time.
                gc.disable()
                try:
                    rows = facts_of(text)
                finally:
                    gc.enable()
                for k, values in zip(keys, key_values):
                    cols[k].extend([values[i]] * len(rows))
                for name, values in zip(syntax_facts.COLUMNS, zip(*rows)):
                    cols[name].extend(values)
                if len(cols["node_id"]) >= OUTPUT_BATCH_ROWS:
                    yield flush()
        if cols["node_id"]:
            yield flush()

    return flatten


PARSE_PARTITIONS_CONF = "spark.stubwise.parse.partitions"

#: Characters of source text that one task parses, about ten seconds of work.
TASK_CHARACTERS = 4_000_000


def spread_texts(texts: DataFrame, *keys: str, partitions: int | None = None) -> DataFrame:
    """The texts dealt over many tasks by ``keys``, for work that is bound by Python.

    Adaptive execution merges partitions by their bytes, and source text compresses
    well: minutes of parsing fit into one merged partition.  A given number of
    partitions is left alone.  It is ``partitions``, else the session setting
    ``spark.stubwise.parse.partitions``, else that of a shuffle, but at least four
    tasks per core and one per :data:`TASK_CHARACTERS`.  To count these, the texts
    are written once.
    """
    spark = texts.sparkSession
    n = partitions or int(spark.conf.get(PARSE_PARTITIONS_CONF, "0") or 0)
    if not n:
        texts, seen = materialize(texts, characters=F.sum(F.length("text")))
        n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism,
                -(-(seen["characters"] or 0) // TASK_CHARACTERS))
    # Hashed once more, since texts that already lie by these keys would stay where they are.
    return texts.repartition(n, F.xxhash64(*keys))


def may_mention(name: str) -> Column:
    """False for a ``text`` that can't have the ASCII identifier ``name``.  Python
    normalizes identifiers, so other letters may stand for it."""
    return F.col("text").contains(name) | F.col("text").rlike(r"[^\x00-\x7F]")


def parse_syntax_nodes(decoded: DataFrame, keys: tuple[str, ...] = ("repo", "path"),
                       status_only: bool = False, partitions: int | None = None,
                       facts_of: Callable[[str], list[tuple]] = syntax_facts.facts) -> DataFrame:
    """Parse every decodable text once into the corpus-wide syntax fact table.

    Input: ``decode_sources`` rows (repo, path, text, read_status).  Only rows
    with read_status 'ok' are parsed.  Filters and column pruning are applied
    before the Python stage, since Catalyst cannot push them through it.
    ``keys`` are passed through to every output row (default repo, path);
    with ``status_only`` only the Module row (the parse status) is produced.
    ``facts_of`` may be another function of :mod:`stubwise.functions.syntax_facts`,
    which reports fewer facts in less time.
    Parsing is CPU-bound Python, so the texts are dealt over many tasks first
    (:func:`spread_texts`, which explains ``partitions``).
    Output columns: the keys, then the facts described in
    :mod:`stubwise.functions.syntax_facts`.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    ship_package()
    texts = spread_texts(decoded.filter(F.col("read_status") == "ok").select(*keys, "text"), *keys,
                         partitions=partitions)
    key_struct = T.StructType([texts.schema[k] for k in keys])
    out = T.StructType(list(key_struct.fields) + FACT_FIELDS)
    return texts.mapInArrow(_flattener(to_arrow_schema(key_struct),
                                       syntax_facts.status_facts if status_only else facts_of), out)



def parse_status(nodes: DataFrame) -> DataFrame:
    """(repo, path, parse_status) from the Module row every parsed file gets."""
    return nodes.filter(F.col("kind") == "Module").select("repo", "path", "parse_status")


def parsed_files(nodes: DataFrame) -> DataFrame:
    """(repo, path) of files whose text parsed."""
    return nodes.filter((F.col("kind") == "Module") & (F.col("parse_status") == "ok")) \
        .select("repo", "path")


def source_health(decoded: DataFrame, nodes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per Python file: read, decode and parse status, line count and size.

    ``lines`` counts LF characters, plus one when the text is non-empty and
    does not end with LF; it and ``parse_status`` are null unless the file
    decoded.  ``bytes`` is the snapshot's size_bytes.
    """
    text = F.col("text")
    lf = F.length(text) - F.length(F.translate(text, "\n", ""))
    lines = F.when(F.col("read_status") != "ok", F.lit(None).cast("bigint")).otherwise(
        (lf + F.when((F.length(text) > 0) & ~text.endswith("\n"), 1).otherwise(0)).cast("bigint"))
    sizes = snapshot.select("repo", "path", F.col("size_bytes").alias("bytes"))
    return (decoded.select("repo", "path", "read_status", lines.alias("lines"))
            .join(parse_status(nodes), ["repo", "path"], "left")
            .join(sizes, ["repo", "path"], "left")
            .select("repo", "path", "read_status",
                    F.when(F.col("read_status") == "ok", F.col("parse_status")).alias("parse_status"),
                    "lines", "bytes"))
