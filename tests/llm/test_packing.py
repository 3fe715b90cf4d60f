from __future__ import annotations

from types import SimpleNamespace

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from shopflow.llm import packing
from shopflow.llm.packing import pack, pack_documents


@given(st.lists(st.integers(1, 64), max_size=60))
def test_each_piece_once_in_the_shortest_sequence(sizes):
    packed = pack(sizes, (16, 32, 64))
    assert sorted(i for _, own in packed for i in own) == list(range(len(sizes)))
    for capacity, own in packed:
        held = sum(sizes[i] for i in own)
        assert capacity == min(x for x in (16, 32, 64) if x >= held)


def test_fills_exactly_when_it_can():
    assert sorted(c for c, _ in pack([40, 24, 33, 31, 10, 6], (16, 32, 64))) == [16, 64, 64]


def test_texts_come_back(spark):
    rows = [(1, "é" * 900), (2, None), (3, ""), (None, "x"), (4, "日本" * 50), (4, "日本" * 50)] + [(k, "w" * k) for k in range(5, 90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    packed = pack_documents(docs, lengths=(64, 128)).collect()
    assert all(r.length <= r.capacity and r.length == sum(len(p.text.encode()) + 1 for p in r.pieces) for r in packed)
    assert len({r.sequence_id for r in packed}) == len(packed)
    texts = {}
    for p in sorted((p for r in packed for p in r.pieces), key=lambda p: p.start):
        texts[p.id] = texts.get(p.id, "") + p.text
    assert len(texts.pop(4)) == 2 * len(rows[4][1])
    assert texts == {i: t or "" for i, t in rows if i != 4}
    assert pack_documents(docs.limit(0)).count() == 0


def test_holds_back_few_windows(monkeypatch):
    """Texts that leave two fifths of every sequence free are released all the same."""
    monkeypatch.setattr(packing, "WINDOW_BYTES", 100_000)
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    read = 0

    def batches():
        nonlocal read
        for i in range(400):
            read += 1
            yield pa.record_batch({"id": [i], "text": ["x" * 5001]})

    released, most = [], 0
    for batch in packing._packed((1024, 8192), pa.int64())(batches()):
        released += [piece["id"] for own in batch.column(3).to_pylist() for piece in own]
        most = max(most, read - len(released))
    assert sorted(released) == list(range(400)) and most <= 3 * 20
