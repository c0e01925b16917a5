"""Scalar functions built as Spark SQL expression strings.

Every function here takes expression strings and returns one, for use in ``selectExpr``, ``where``
or ``expr``. A string reaches the JVM in one call, whereas a ``Column`` tree costs several calls per
node, which adds seconds to plans that repeat an expression over dozens of columns. Identifiers and
values that come from data are always escaped with ``sql.quote`` and ``sql.literal``.
"""
