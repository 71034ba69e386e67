"""Pack documents into fixed windows of tokens by joining and cutting them.

All documents' ids form one long row.  Tasks write their ids to token files
and report totals; the prefix sum of the totals gives every document its
place in the row, and windows of ``length`` ids cut the row.  A document that
crosses a border becomes one piece a window.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.encoding import read_tokens, write_tokens

SEQUENCE_TOKENS = 2048


def pack(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of all documents, each in its sequence.

    Columns: doc_id, start (the document's ids before the piece), length,
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset
    (the place in the sequence).  Only the last sequence can be shorter than
    ``length``.  Every document ends with the end id, so a null or empty text
    gives one piece of one id; repeated rows are packed each; an empty table
    gives no pieces.
    """
    files = write_tokens(docs, tokenizer, by_id=False)
    placed = read_tokens(files).withColumn("doc_tokens", (F.octet_length("ids") / 4).cast("long"))
    first, last = F.floor(F.col("start") / length), F.floor((F.col("start") + F.col("doc_tokens") - 1) / length)

    def piece(window: Column) -> Column:
        begin = F.greatest(F.col("start"), window * length)
        end = F.least(F.col("start") + F.col("doc_tokens"), (window + 1) * length)
        return F.struct(
            (begin - F.col("start")).alias("start"),
            (end - begin).alias("length"),
            F.substring("ids", ((begin - F.col("start")) * 4 + 1).cast("int"), ((end - begin) * 4).cast("int")).alias("ids"),
            window.alias("sequence_id"),
            (begin - window * length).alias("offset"),
        )

    # Cut before exploding: a long document's ids aren't copied for each of its pieces.
    cut = placed.select("doc_id", "doc_tokens", F.explode(F.transform(F.sequence(first, last), piece)).alias("piece"))
    return cut.select("doc_id", "piece.start", "piece.length", "piece.ids", "doc_tokens", "piece.sequence_id", "piece.offset")


def packed_ids(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` with the byte-level tokenizer of ``tokenizer_dir`` (by default ``TOKENIZER_DIR``)."""
    return pack(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` and show each piece's ids by their CRC-32."""
    pieces = packed_ids(docs, tokenizer_dir)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_pieces_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole corpus into sequences of at most 2,048 tokens."""
    return packed_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"))
