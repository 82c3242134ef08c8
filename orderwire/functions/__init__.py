"""Scalar functions.

Most take and return Spark SQL expression strings for use in ``selectExpr`` and ``where``, so they run as
generated JVM code. Only JSON and XML are parsed in Python, on Arrow batches; ``json_text`` and ``xml_tree`` explain why.
"""
