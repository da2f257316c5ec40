"""Structured Streaming jobs that incrementally update warehouse tables.

Corrections can arrive arbitrarily late and must still be applied, so no job uses a watermark. Each job stores
its checkpoint in the warehouse and can replay a batch after a crash without losing or duplicating rows.
"""
