"""What the language model sends to its shared tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tremor.llm import language_model
from tremor.session import new_run_dir


def test_no_bucket_gets_all_documents(spark, monkeypatch):
    """A chunk's documents wait for their weights in a bucket of their own choice."""
    whole = language_model._back_off

    def bounded(bucket):
        assert bucket.num_rows - bucket.column("docs").null_count <= 12, "most documents in one bucket"
        return whole(bucket)

    monkeypatch.setattr(language_model, "_back_off", bounded)
    monkeypatch.setattr(language_model, "partition_count", lambda *_: 16)
    docs = spark.range(400).selectExpr("id as doc_id", "concat('a b c', id % 7) as text", "id % 3 > 0 as training")
    found, _ = language_model.score(docs.repartition(40), new_run_dir(spark, "headers"))  # 40 chunks
    assert found.count() == 400


def test_each_context_is_prepared_in_one_turn_only(monkeypatch):
    texts = [f"a b c{i % 7} d{i % 3} b a" for i in range(60)]
    columns = {"doc_id": range(60), "text": texts, "training": [i % 4 > 0 for i in range(60)], "row": range(60)}
    (chunk,) = language_model._chunk(pa.table({c: list(v) for c, v in columns.items()}).to_batches())
    chunk, answers, discounts = pa.Table.from_batches([chunk]), [], []
    found = pa.table({"order": pa.array([], pa.int32()), "bucket": pa.array([], pa.int32()), "counts": pa.array([], pa.binary())})
    for order in range(language_model.ORDER):
        sent = language_model._send(order, 1)(chunk, found) if order else pa.Table.from_batches(language_model._send_words(1)(chunk.to_batches()))
        rows = language_model._sum(sent).to_pylist()
        answers += [{"order": order, "bucket": 0, "counts": r["counts"]} for r in rows if r["chunk"] >= 0]
        discounts.append(language_model.Discounts.of(np.frombuffer(rows[-1]["counts"], np.int64)))
        found = pa.Table.from_pylist(answers, found.schema)
    packed, pack = [], language_model._pack_sorted
    monkeypatch.setattr(language_model, "_pack_sorted", lambda keys: packed.append(len(keys)) or pack(keys))
    sent = [r for turn in range(2) for r in language_model._weigh(discounts, 8, turn)(chunk, found).to_pylist()]
    assert sum(packed) == sum(len(language_model._unpack_sorted(r["keys"])) for r in sent if r["keys"] is not None) > 0
    assert sum(r["docs"] is not None for r in sent) == 1


def test_hashes_alike_but_for_their_lowest_bits_are_told_apart():
    keys = np.array([7, 5, 2**63 + 1, 5, 6, 2**63, 7, 4], np.uint64)
    distinct, at = language_model._distinct(keys)
    assert distinct.tolist() == [4, 5, 6, 7, 2**63, 2**63 + 1]
    assert distinct[at].tolist() == keys.tolist()


def test_chunks_are_stored_where_their_counts_meet_them(spark):
    """Joined to counts by chunk, only the counts are shuffled; the table's name is gone afterwards."""
    chunks = spark.range(40).selectExpr("id as chunk", "cast(id as string) as words")
    counts = spark.range(80).selectExpr("id % 40 as chunk", "id as n")
    join = lambda chunk, own: pa.table({"chunk": chunk.column("chunk"), "n": [own.num_rows]})
    with language_model._bucketed(chunks, f"{new_run_dir(spark, 'chunks')}/chunks", 8) as stored:
        joined = stored.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(join, "chunk long, n long")
        assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
        assert sorted(map(tuple, joined.collect())) == [(i, 2) for i in range(40)]
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("chunks_")]
