"""splitfeed: replicate change feeds of schemaless JSON documents into typed Spark tables.

A change log of insert, update and delete envelopes is decoded, validated and split into
one typed main row per document plus one detail row per dynamic (unknown) top-level field,
so that new fields need no schema change. The current main table is the last write per
key; the detail table is append-only. A wide view joins them back for analysis.
Everything runs as DataFrame / Spark SQL plans, in batch or with Structured Streaming.
"""

from splitfeed.spec import CollectionSpec, Extraction, DEFAULT_SPEC

__all__ = ["CollectionSpec", "Extraction", "DEFAULT_SPEC"]
