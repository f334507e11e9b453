"""A PySpark engine for the handmade-goods marketplace warehouse.

It conforms four differently shaped shop exports into one order row, audits
them for missing values, loads them into a star schema with type 1 upserts
and surrogate keys, and maintains a customer report mart that is refreshed
incrementally for the customers whose data changed.
"""

__version__ = "0.1.0"
