"""Packing documents into training sequences of one length, by harmonic classes.

A piece of n tokens belongs to class k = capacity // n: exactly k such pieces fit into a sequence. So a sequence of class
k takes k pieces of that class whatever their lengths, and workers fill sequences without comparing lengths: a piece's
position in its class says where it goes. Documents are cut so that pieces fill their share of a sequence nearly or wholly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.llm.tokens import encoder

PIECES = "doc_id {id}, start long, length long, doc_tokens long, ids binary"
ROWS = 256  # pieces in an Arrow batch


def cut(tokens: int, capacity: int, waste: int = 64) -> Iterator[int]:
    """Lengths of the pieces that a document of so many tokens is cut into.

    Whole sequences first. A rest stays in one piece if it leaves at most 1/waste of its share of a sequence
    empty; else it gives up a piece that fills the next smaller share.
    """
    yield from (capacity for _ in range(tokens // capacity))
    rest = tokens % capacity
    while rest:
        places = capacity // rest
        share = capacity // places
        piece = rest if (share - rest) * waste <= share else capacity // (places + 1)
        yield piece
        rest -= piece


def tokenize(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 1) -> DataFrame:
    """The pieces of all documents: doc_id, start, length, doc_tokens and ids (little-endian unsigned 32-bit).

    ``start`` counts the document's ids before the piece, ``doc_tokens`` all its ids with ``end_id``, which closes every
    document. A null or empty text has that id alone. Repeated rows are documents of their own. ``tokenizer``
    is the path of a tokenizer file on every executor.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).ids
        rows = []
        for batch in batches:
            kinds = [batch.column(0).type, pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            for key, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4", copy=False)
                start = 0
                for length in cut(len(ids), capacity):
                    rows.append((key.as_py(), start, length, len(ids), ids[start:start + length].tobytes()))
                    start += length
                    if len(rows) == ROWS:
                        yield _batch(rows, kinds)
                        rows = []
        if rows:
            yield _batch(rows, kinds)

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES.format(id=docs.schema["doc_id"].dataType.simpleString()))


def _batch(rows: list[tuple], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])


def _fill(capacity: int):
    """Pack the pieces of one small table, longest first, each into the first sequence with room."""
    def fill(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "_order"], ascending=[False, True], kind="stable")
        filled, sequence, offset = np.zeros(len(pieces), np.int64), [], []
        for length in pieces["length"]:
            place = int(np.argmax(filled + length <= capacity))
            sequence.append(place)
            offset.append(filled[place])
            filled[place] += length
        return pieces.assign(sequence_id=pieces["_first"] + np.array(sequence, np.int64), offset=np.array(offset, np.int64))
    return fill


def place(pieces: DataFrame, capacity: int, order: list[Column]) -> DataFrame:
    """pieces with sequence_id and offset: where each one lies in the packed sequences, numbered from 0.

    pieces is a stored table with a column length between 1 and capacity, read several times; ``order``
    makes its rows distinct. Classes are numbered in chunks by a hash of ``order``, so no class lies in one task. What is
    left of a class when its last sequence is not full goes into common sequences: fewer than ``capacity`` tokens a class, so a
    small table at any size of the corpus.
    """
    spark = pieces.sparkSession
    chunks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = (pieces.withColumn("_places", F.expr(f"{capacity} div length"))
             .withColumn("_order", F.xxhash64(*order)).withColumn("_chunk", F.pmod("_order", F.lit(chunks))))
    counts = known.groupBy("_places", "_chunk").agg(F.count(F.lit(1)).alias("n"))
    own = Window.partitionBy("_places")
    counts = counts.select("_places", "_chunk", F.sum("n").over(own).alias("_total"),
                           (F.sum("n").over(own.orderBy("_chunk")) - F.col("n")).alias("_before"))
    # One row for each of the at most ``capacity`` classes.
    classes = sorted(counts.groupBy("_places").agg(F.first("_total").alias("n")).collect())
    first, firsts = 0, []
    for places, total in classes:
        firsts.append((places, first))
        first += total // places
    firsts = F.broadcast(spark.createDataFrame(firsts, "_places long, _first long"))
    inside = F.row_number().over(Window.partitionBy("_places", "_chunk").orderBy("_order", *order))
    placed = (known.join(counts, ["_places", "_chunk"]).withColumn("_rank", F.col("_before") + inside - 1)
              .join(firsts, "_places"))
    full = F.expr("_rank div _places < _total div _places")
    sequence = Window.partitionBy("sequence_id").orderBy("_rank")
    whole = (placed.where(full).withColumn("sequence_id", F.expr("_first + _rank div _places"))
             .withColumn("offset", F.sum("length").over(sequence) - F.col("length")))
    rest = placed.where(~full).withColumn("_first", F.lit(first).cast("long"))
    schema = f"{_ddl(rest)}, sequence_id long, offset long"
    rest = rest.groupBy("_first").applyInPandas(_fill(capacity), schema)
    return whole.unionByName(rest).select(*pieces.columns, "sequence_id", "offset")


def _ddl(frame: DataFrame) -> str:
    return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in frame.schema)


def sequences(placed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """The packed sequences: sequence_id, ids (array of int) and documents (doc_id, start, offset, length of each piece).

    Sequences are padded to capacity with pad_id, except those whose length is a power of two. placed has the columns of
    ``tokenize`` and ``place``.
    """
    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("offset")
        ids = np.frombuffer(b"".join(rows["ids"]), "<u4").astype(np.int64)
        if len(ids) & (len(ids) - 1):
            ids = np.append(ids, np.full(capacity - len(ids), pad_id))
        parts = rows[["doc_id", "start", "offset", "length"]].to_dict("records")
        return pd.DataFrame({"sequence_id": rows["sequence_id"].iloc[:1], "ids": [ids], "documents": [parts]})

    kind = placed.schema["doc_id"].dataType.simpleString()
    schema = (f"sequence_id long, ids array<long>, "
              f"documents array<struct<doc_id: {kind}, start: long, offset: long, length: long>>")
    return placed.select("sequence_id", "doc_id", "start", "offset", "length", "ids").groupBy("sequence_id").applyInPandas(joined, schema)
