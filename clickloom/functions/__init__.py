"""Row-level expression helpers.

The helpers take and return Spark SQL expression strings, so a query over dozens of fields is planned from a few
parsed strings instead of thousands of Py4J calls into the JVM.
"""
