"""Scalar helpers that take and return Spark SQL expression strings.

Jobs apply these to dozens of columns. A SQL string needs one JVM call per expression,
whereas ``Column`` objects need several per operator, which would dominate a small load's runtime.
"""
