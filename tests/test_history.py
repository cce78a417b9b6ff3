"""The history of a document store, taken over into the raw and statistics stores."""

import json
import os

import pytest
from linkpulse.sources.documents import DocumentStore
from linkpulse.sources.history import import_history
from linkpulse.sources.tables import read_link_stats_store, read_raw_store

SEEN = {"name": "1", "origin": "A", "destination": "B", "time": "31/03/2026 23:59:55", "link": "AB", "position": 1.5, "spacing": -1.0, "speed": 4.0}
# Made up for the test: documents as a restarted job left them, with odd ones among them.
DOCUMENTS = [
    {"_id": "1", **SEEN},
    {"_id": "2", **SEEN},  # written again
    {"_id": "3", **SEEN, "name": " 1"},
    {"_id": "4", **SEEN, "speed": None},
    {"_id": "5", **SEEN, "time": "01/04/2026 00:00:00", "speed": None},
    {"_id": "6", "name": "2"},
    {"_id": "7"},
    {"_id": "8", "name": None, "speed": None},
]


def write_documents(folder, documents):
    os.makedirs(f"{folder}/raw_data", exist_ok=True)
    with open(f"{folder}/raw_data/documents.json", "w") as f:
        f.writelines(json.dumps(d) + "\n" for d in documents)
    return DocumentStore("json", {"path": folder + "/{collection}"})


def test_repeated_documents_are_one_observation_and_a_repeated_import_changes_nothing(spark, scratch):
    store = write_documents(f"{scratch}/documents", DOCUMENTS)
    raw, stats = f"{scratch}/raw", f"{scratch}/stats"
    for _ in range(2):
        import_history(spark, store, raw, stats)
        rows = {(r["name"], str(r["time"]), r["link"], r["speed"]) for r in read_raw_store(spark, raw).collect()}
        assert read_raw_store(spark, raw).count() == 5 and rows == {
            ("1", "2026-03-31 23:59:55", "AB", 4.0),
            (" 1", "2026-03-31 23:59:55", "AB", 4.0),
            ("1", "2026-03-31 23:59:55", "AB", None),
            ("1", "2026-04-01 00:00:00", "AB", None),
            ("2", "None", None, None),
        }
        counts = {(str(r["time"]), r["link"]): (r["vcount"], r["vspeed"]) for r in read_link_stats_store(spark, stats).collect()}
        assert counts == {("2026-03-31 23:59:55", "AB"): (3, 4.0), ("2026-04-01 00:00:00", "AB"): (1, None), ("None", None): (1, None)}


def test_a_store_without_documents_gives_empty_stores(spark, scratch):
    import_history(spark, DocumentStore("json", {"path": f"{scratch}/none/{{collection}}"}), f"{scratch}/raw", f"{scratch}/stats")
    assert read_raw_store(spark, f"{scratch}/raw").isEmpty() and read_link_stats_store(spark, f"{scratch}/stats").isEmpty()
