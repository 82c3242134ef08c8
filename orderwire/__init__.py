"""Orderwire: supplier EDI traffic and purchase-order reconciliation on Spark.

Every job in ``plans``, ``streaming``, ``reports`` and ``models`` is called as
``job(spark, input_dir, output_dir=None, **parameters)`` and returns a DataFrame.
The underlying DataFrame transformations are in ``operators``.
"""

__version__ = "0.2.0"
