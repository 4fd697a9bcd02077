"""Tables that are updated incrementally from Structured Streaming or scheduled batch loads.

Mutations can arrive weeks late and duplicates at any time, so no watermark is used. State is
stored in Parquet tables rather than on executors, and each batch recomputes only the affected rows.
"""
