"""Row-level rules and aggregates, written as Spark SQL expressions.

Every function here takes and returns SQL strings, for use in ``selectExpr``, ``where`` and
``F.expr``. They compile to built-in expressions only and support both batch and streaming
DataFrames. Strings are used because a model or transform has hundreds of terms, and each
``Column`` operation costs several JVM calls while a whole SQL expression costs one.
Escape identifiers with ``sql.quote`` and values with ``sql.literal``.
"""
