"""The storage layer: published Parquet tables, scratch space and the audit trail."""
