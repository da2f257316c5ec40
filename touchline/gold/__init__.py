"""The gold layer: seven dimensions, three fact tables at different grains, and five materialized aggregates."""
