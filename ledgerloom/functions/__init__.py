"""Spark SQL expression builders for report text, amounts, timestamps and keys. All expressions run in the JVM.

The functions take and return SQL strings for ``selectExpr``, ``where`` and ``sql.named``. A string of any size
reaches the JVM in one Py4J call, whereas building a ``Column`` costs several calls per operator.
"""
