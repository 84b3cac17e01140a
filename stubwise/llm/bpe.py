"""Byte-level BPE encoding and decoding of whole texts.

A long text is cut into chunks that overlap their successor.  Every chunk is
pre-tokenised on its own, in parallel.  The split pattern never looks back, so
once two neighbouring chunks share a pre-token boundary in their overlap they
agree on all later ones: the text is cut there, and the pieces are encoded in
parallel.  Where an overlap holds no common boundary (one endless word), the
rest of the text stays one piece, so the ids always equal those of the whole
text.  Texts of up to one chunk are a piece by themselves and never move.

Ids travel as packed little-endian unsigned 32-bit integers.  A null text is
encoded like an empty one; repeated rows give repeated results; all other
columns are kept.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stubwise.llm.texts import table
from stubwise.session import ship_package

#: Split pattern of the public 50k rank files.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Codec:
    """A rank vocabulary and its split pattern.

    The file is read where the job starts and sent with the tasks (under 1 MB),
    so executors need no copy of it.
    """

    def __init__(self, rank_file: str, split: str = SPLIT):
        ship_package()
        with open(rank_file, "rb") as f:
            self.ranks = f.read()
        self.split = split

    def encoding(self):
        """The tokenizer for this vocabulary, built once per task."""
        import tiktoken

        pairs = (line.split() for line in self.ranks.splitlines() if line)
        return tiktoken.Encoding(
            "ranks", pat_str=self.split, special_tokens={},
            mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})

    def encode(self, text: Column) -> Column:
        """Packed ids of a text (``ids``) and the bytes they stand for
        (``raw``), from one function, so that a task holds one tokenizer."""
        codec = self

        @F.pandas_udf("ids binary, raw binary")
        def packed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            encoding = codec.encoding()
            for texts in batches:
                ids = [encoding.encode_to_numpy(t, disallowed_special=()).astype("<u4") for t in texts]
                yield pd.DataFrame({"ids": [i.tobytes() for i in ids],
                                    "raw": [encoding.decode_bytes(i.tolist()) for i in ids]}, dtype=object)

        return packed(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column) -> Column:
        """Bytes that packed ids stand for."""
        codec = self

        @F.pandas_udf("binary")
        def raw(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            import numpy as np

            to_bytes = codec.encoding().decode_bytes
            for packed in batches:
                yield pd.Series([to_bytes(np.frombuffer(p, "<u4").tolist()) for p in packed],
                                dtype=object)

        return raw(ids)


def boundaries(split: str, overlap: int):
    """UDF: positions after a non-space character where a pre-token ends, in the
    first ``overlap`` characters of a chunk (``head``) and in the overlap behind
    its own ``size`` characters, counted from there (``tail``)."""

    @F.pandas_udf("head array<int>, tail array<int>")
    def found(chunks: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        import regex

        pattern = regex.compile(split)
        rows = []
        for text, size in zip(chunks, sizes, strict=True):
            ends = [m.end() for m in pattern.finditer(text)]
            # The end of the chunk is no boundary: its last pre-token may go on.
            ends = [e for e in ends if e < len(text) and not text[e - 1].isspace()]
            rows.append(([e for e in ends if e < overlap], [e - size for e in ends if e >= size]))
        return pd.DataFrame(rows, columns=["head", "tail"])

    return found


def pieces(texts: DataFrame, split: str, chunk: int, overlap: int) -> DataFrame:
    """Cut ``texts`` (key, text) into rows (key, piece, text) whose encodings,
    joined in order of ``piece``, are the encoding of the text."""
    parts = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk}}}"), F.lit(0))
    chunks = (texts.select("key", parts.alias("parts"))
              .select("key", F.posexplode(F.transform("parts", lambda p, i: F.struct(
                  p.alias("own"), F.coalesce(F.substring(F.get("parts", i + 1), 1, overlap),
                                             F.lit("")).alias("next")))).alias("k", "c"))
              .select("key", "k", "c.own", "c.next").repartition("key", "k"))
    seen = chunks.withColumn("ends", boundaries(split, overlap)(F.concat("own", "next"), F.length("own")))
    order = Window.partitionBy("key").orderBy("k")
    cut = F.array_min(F.array_intersect(F.lag("ends.tail").over(order), "ends.head"))
    cuts = (seen.withColumn("cut", F.when(F.col("k") == 0, 0).otherwise(cut))
            .withColumn("lost", F.max(F.col("cut").isNull()).over(order))
            .withColumn("cut", F.when(~F.col("lost"), F.col("cut")))
            .withColumn("piece", F.count("cut").over(order)))
    start = F.coalesce("cut", F.lit(0))
    sides = F.array(
        F.struct((F.col("piece") - 1).alias("piece"), F.expr("substring(own, 1, coalesce(cut, 0))").alias("text")),
        F.struct(F.col("piece"), F.substring("own", start + 1, F.length("own")).alias("text")))
    return (cuts.select("key", "k", F.explode(sides).alias("s"))
            .filter(F.col("s.text") != "")
            .groupBy("key", "s.piece")
            .agg(F.array_sort(F.collect_list(F.struct("k", "s.text"))).alias("t"))
            .select("key", "piece", F.array_join("t.text", "").alias("text")))


def encode(df: DataFrame, codec: Codec, text: str = "text", code: str = "code",
           chunk: int = 65536, overlap: int = 1024) -> DataFrame:
    """Replace column ``text`` by the struct ``code``: the packed ``ids`` of the
    whole text and the ``raw`` bytes decoded from them, piece by piece."""
    others = [F.col(c) for c in df.columns if c != text]
    is_long = F.coalesce(F.length(text) > chunk, F.lit(False))
    whole = df.filter(~is_long).select(*others, codec.encode(F.col(text)).alias(code))
    # Equal long texts are cut and encoded once.
    row = F.struct(*others) if others else F.lit(0)
    rows = df.filter(is_long).select(row.alias("row"), F.col(text).alias("text"), F.sha2(text, 256).alias("key"))
    cut = pieces(rows.select("key", "text").dropDuplicates(["key"]), codec.split, chunk, overlap)

    def joined(part: str) -> Column:
        return F.unhex(F.array_join(F.transform("pieces", lambda p: F.hex(p["code"][part])), "")).alias(part)

    codes = (cut.repartition("key", "piece").select("key", "piece", codec.encode(F.col("text")).alias("code"))
             .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("piece", "code"))).alias("pieces"))
             .select("key", F.struct(joined("ids"), joined("raw")).alias("code")))
    long = rows.select("row", "key").join(codes, "key")
    return whole.unionByName(long.select(*[F.col("row")[c].alias(c) for c in df.columns if c != text],
                                         F.col("code").alias(code)))


def tokenized(df: DataFrame, rank_file: str) -> DataFrame:
    """Token count of each text, digest of its packed ids, and digest of the
    bytes decoded from them; other columns are kept, unless they have one of
    these names."""
    new = ["n_tokens", "ids_sha256", "decoded_sha256"]
    others = [c for c in df.columns if c not in (*new, "text")]
    code = "_".join(["code", *others])  # a name that no column has
    encoded = encode(df.select(*others, "text"), Codec(rank_file), code=code)
    ids, raw = F.col(code)["ids"], F.col(code)["raw"]
    return encoded.select(*others, (F.length(ids) / 4).cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2(raw, 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the multilingual 50k vocabulary found in
    ``tokenizer_dir`` (default: environment variable TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return tokenized(docs, os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
