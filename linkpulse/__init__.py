"""linkpulse: road-traffic telemetry analytics on Spark.

The library loads simulator trajectory exports, replays them as a stream of
JSON position messages, ingests that stream into two stores (raw observations
and per-micro-batch link statistics) and answers questions over them: which
link was least busy or fastest at an instant, which vehicle travelled
farthest, how vehicles moved through the road network, and how healthy the
stream and the stores are.

Everything is written with the DataFrame and Structured Streaming APIs, so the
same column functions serve batch backfills and live ingestion.
"""

__all__ = ["config", "schemas"]
