"""Persisted tables maintained incrementally by Structured Streaming.

Events can arrive days late and alerts can be revised months later. No late data may be dropped, so
there are no watermarks. Tables with small groups keep them in Spark's keyed state store (``keyed``).
The others store partial aggregates in date-partitioned Parquet (``incremental``), where old periods
add no processing cost until a late row arrives for them.
"""
