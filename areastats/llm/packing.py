"""Packing of documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut into whole sequences and a rest; no
other document is cut. Pieces are placed by the sum-of-squares rule: each goes
to the open sequence that leaves the smallest sum over all gaps of the squared
number of open sequences with that gap; a new one is opened where none fits. Keeping the counts
level keeps every size of gap in stock, so later pieces find one that fits.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.llm.tokenizer_words import tokenizer_path, word_ids
from areastats.sources.sinks import stage
from areastats.sources.tables import Tables

# Pieces placed by one task. Each group leaves a few sequences partly filled, far below 0.1 % of them.
PIECES_PER_GROUP = 100_000


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's ids and ``end_id``, cut at ``capacity``.

    Ids never leave the task that made them; a piece is described by its place,
    length and the CRC-32 of its little-endian 32-bit ids. A null text is empty
    and gives one piece that holds ``end_id`` alone.
    """
    end = end_id.to_bytes(4, "little")

    @F.pandas_udf("array<struct<length: long, ids_crc32: long>>")
    def cut(texts: pd.Series) -> pd.Series:
        ids = word_ids(tokenizer)
        out = []
        for text in texts:
            packed = ids.ids(text) + end
            parts = [packed[i : i + 4 * capacity] for i in range(0, len(packed), 4 * capacity)]
            out.append([{"length": len(p) // 4, "ids_crc32": zlib.crc32(p)} for p in parts])
        return pd.Series(out)

    return docs.select("doc_id", F.posexplode(cut("text")).alias("piece", "cut")).select(
        "doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"), "cut.*"
    )


def place_by_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each item, placed in the given order by the sum-of-squares rule.

    Ties go to the smallest gap that fits. Lengths are 1 to ``capacity``.
    """
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by gap
    counts = np.zeros(capacity + 1, np.int64)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made = 0
    for i, n in enumerate(lengths.tolist()):
        # Moving a bin from gap g to g - n changes the sum by 2 * (counts[g - n] - counts[g] + 1); full bins count nothing.
        change = counts[: capacity + 1 - n] - counts[n:]
        change += 1
        change[counts[n:] == 0] = np.iinfo(np.int64).max
        if counts[n]:
            change[0] = -counts[n]
        change[-1] = np.iinfo(np.int64).max - 1  # a new bin only where no open one fits
        gap = int(change.argmin()) + n
        if gap == capacity:
            number, made = made, made + 1
        else:
            number = open_bins[gap].pop()
            counts[gap] -= 1
        bins[i], offsets[i] = number, capacity - gap
        if gap > n:
            open_bins[gap - n].append(number)
            counts[gap - n] += 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int, per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    Pieces are dealt by a hash into groups of about ``per_group`` and each group
    is packed by one task, longest pieces first. ``pieces`` is read twice (once
    to count), so it should be a written table.
    """
    groups = -(-max(pieces.count(), 1) // per_group)
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).alias("group")
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        bins, rows["offset"] = place_by_squares(rows["length"].to_numpy(), capacity)
        rows["sequence_id"] = rows["group"] + groups * bins
        return rows.drop(columns="group")

    return pieces.select("doc_id", "piece", "start", "length", "ids_crc32", group).groupBy("group").applyInPandas(place, columns)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Each document's pieces with the sequence and offset that hold them.

    Null and empty texts give a piece of one id; an empty table gives no rows;
    repeated rows are packed as often as they come.
    """
    return pack(stage(token_pieces(docs, tokenizer, end_id, capacity), "token-pieces"), capacity)


def pack_document_table(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 4,096 tokens of the 49k word vocabulary."""
    return pack_documents(Tables(spark, folder)["documents"], tokenizer_path("word_bpe_49k.json"))
