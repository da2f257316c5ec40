"""Touchline: a football statistics warehouse on PySpark.

CSV exports are ingested as strings (``bronze``), cleaned and typed (``silver``) and modelled as
facts, dimensions and aggregates (``gold``). ``analytics`` and ``models`` read the result,
``quality`` validates it, ``expansion`` scales it up for load tests and ``streaming`` updates
parts of it incrementally.
"""

__version__ = "0.1.0"
