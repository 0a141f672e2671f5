"""Operators that transform a document table into training data for language models.

A document table has an integer ``doc_id`` column and a ``text`` column. Each operator reads only
the columns it specifies, so extra input columns never cause name collisions. Unless documented
otherwise, null text is treated as empty, null or duplicate ``doc_id`` values are passed through,
every input row gets its own result, and empty input produces empty output.

Intermediate results are written under ``spark.checkpoint.dir``, so jobs tolerate executor loss at
any point. Nothing else in the library imports this package.
"""
