"""Readers for the warehouse's sources: CSV exports on disk or in a feed table, and landed raw tables."""
