"""DataFrame-to-DataFrame operators, independent of input and output directories.

Data may be heavily skewed on any key (a mailbox, an order, a GTIN, a set of duplicates). Operators therefore use
aggregates with a map-side combine, join through ``keyed.lookup``, and compute running values with
``running.add_running_aggregates``. Plain windows are used only on rows already reduced to one per day or time bucket.
"""
