"""The bronze layer: raw source data stored as strings, with lineage metadata."""
