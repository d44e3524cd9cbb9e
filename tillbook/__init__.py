"""Tillbook builds fact tables and merchant reports from marketplace bookings on Spark.

``plans`` and ``streaming`` contain the runnable jobs. They are composed from ``operators``
(DataFrame transformations), ``functions`` (Column expressions) and ``sources`` (I/O).
"""

__version__ = "0.1.0"
