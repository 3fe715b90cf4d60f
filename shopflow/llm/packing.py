"""Packs documents into training sequences of a few permitted lengths.

Lengths count UTF-8 bytes, the tokens of a byte-level model, and one more for
the mark that ends a document. Documents longer than the longest sequence are
cut between characters. Each task packs the documents it reads, a window at a
time, longest piece first: a piece goes where it leaves the least room. If it
fits nowhere, a sequence is opened of the length that costs least for each byte
it can be expected to hold, given what else is still to be packed. In the end
every sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LENGTHS = (1024, 2048, 4096, 8192)
# Cost of a sequence: its length, and attention over it, which costs as much
# again at this length.
ATTENTION_LENGTH = 32_768
WINDOW_BYTES = 16 << 20
# Sequences less full than this are packed again with the next windows, until
# their oldest piece has waited for so many.
FULL = 0.98
MOST_WAITS = 2


def cost(length: int) -> float:
    return length * (1 + length / ATTENTION_LENGTH)


def pack(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> list[tuple[int, list[int]]]:
    """Sequences as their length and the indices of the pieces in each."""
    lengths = sorted(lengths)
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    rising = np.array([sizes[i] for i in reversed(order)], dtype=np.int64)
    below = np.concatenate([[0], np.cumsum(rising)])
    room: list[tuple[int, int]] = []  # free space and index of each open sequence
    found: list[list[int]] = []
    for done, i in enumerate(order):
        size = sizes[i]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, k = room.pop(at)
        else:
            def for_each_byte(length: int) -> float:
                fitting = min(int(np.searchsorted(rising, length - size, "right")), len(order) - done - 1)
                return cost(length) / (size + min(length - size, int(below[fitting])))

            free, k = min((x for x in lengths if x >= size), key=for_each_byte), len(found)
            found.append([])
        found[k].append(i)
        if free > size:
            insort(room, (free - size, k))
    held = [sum(sizes[i] for i in own) for own in found]
    return [(next(x for x in lengths if x >= n), own) for n, own in zip(held, found)]


def pieces(text: bytes, longest: int) -> Iterator[tuple[int, bytes]]:
    """Start and bytes of the parts of a text, cut between characters."""
    start = 0
    while len(text) - start >= longest:
        end = start + longest - 1
        while text[end] & 0xC0 == 0x80:
            end -= 1
        yield start, text[start:end]
        start = end
    yield start, text[start:]


def _packed(lengths: Sequence[int], kind: pa.DataType):
    schema = pa.schema([("sequence_id", pa.int64()), ("capacity", pa.int64()), ("length", pa.int64()),
                        ("pieces", pa.list_(pa.struct([("id", kind), ("start", pa.int64()), ("text", pa.string())])))])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        number, window = TaskContext.get().partitionId() << 33, 0

        def sequences(last: bool) -> pa.RecordBatch:
            nonlocal waiting, number, window
            now, waiting, rows = waiting, [], []
            for capacity, own in pack([len(text) + 1 for _, _, text, _ in now], lengths):
                length = sum(len(now[i][2]) + 1 for i in own)
                waited = window - min(now[i][3] for i in own)
                if not last and length < FULL * capacity and waited < MOST_WAITS:
                    waiting += [now[i] for i in own]
                    continue
                rows.append((number, capacity, length, [{"id": now[i][0], "start": now[i][1], "text": now[i][2]} for i in own]))
                number += 1
            window += 1
            return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows) if rows else [[]] * 4, schema)], schema=schema)

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = (text.as_py() or "").encode()
                waiting += [(doc_id, start, piece, window) for start, piece in pieces(text, max(lengths))]
                size += len(text) + 1
                if size >= WINDOW_BYTES:
                    yield sequences(last=False)
                    size = 0
        yield sequences(last=True)

    return packed


def pack_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """One row per sequence: ``sequence_id``, ``capacity`` (one of ``lengths``),
    ``length`` (bytes in use) and ``pieces``: ``id``, ``start`` in bytes and
    ``text`` of each part of a document.

    Every byte of every row is in exactly one piece. A NULL or empty text is an
    empty piece, rows without an id keep a NULL there and repeated rows are
    packed as often as they occur. Documents aren't shuffled, so the sequences
    depend on how the input is split.
    """
    field = documents.select(id_col).limit(0).toArrow().schema.field(0)
    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, F.col(text_col).alias("text")).mapInArrow(
        _packed(lengths, field.type),
        f"sequence_id long, capacity long, length long, pieces array<struct<id: {kind}, start: long, text: string>>")


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` as training sequences."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
