"""Documents published again change nothing, and equal rows stay."""

import pytest

from linkpulse.sources import documents
from linkpulse.sources.documents import DocumentStore


def test_loading_twice_changes_nothing(spark, scratch, monkeypatch):
    monkeypatch.setattr(documents, "COPIES", 3)
    store = DocumentStore("json", {"path": f"{scratch}/{{collection}}"})
    rows = spark.createDataFrame([("a", 1.5)] * 8 + [("a ", None), (None, None), (None, None)], "name string, speed float")
    fields = rows.schema
    assert store.read(spark, "cars", fields).count() == 0
    for _ in range(2):
        store.publish(rows, "cars")
        assert sorted(map(repr, store.read(spark, "cars", fields).collect())) == sorted(map(repr, rows.collect()))
    more = rows.limit(0).unionByName(spark.createDataFrame([("a", 1.5)] * 9 + [("b", 2.0)], fields))
    store.publish(more, "cars")  # one more copy and a new row
    assert store.read(spark, "cars", fields).count() == 13
    assert spark.read.json(f"{scratch}/cars").select("_id").distinct().count() == 13


def test_the_environment_names_the_store(monkeypatch):
    monkeypatch.delenv("LINKPULSE_DOCUMENTS_FORMAT", raising=False)
    with pytest.raises(ValueError, match="LINKPULSE_DOCUMENTS_FORMAT"):
        documents.store_from_environment()
    monkeypatch.setenv("LINKPULSE_DOCUMENTS_FORMAT", "mongodb")
    # Made up: a server that does not exist.
    monkeypatch.setenv("LINKPULSE_DOCUMENTS_OPTIONS", '{"connection.uri": "mongodb://nowhere", "collection": "{collection}"}')
    store = documents.store_from_environment()
    assert store.format == "mongodb" and store.options_of("raw_data")["collection"] == "raw_data"
