"""Silver layer: typed, cleaned and deduplicated tables with referential integrity."""
