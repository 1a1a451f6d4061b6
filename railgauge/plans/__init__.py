"""Named queries. Each takes a session and a folder of input tables and returns a DataFrame.

Queries compose readers and operators using the default settings. Queries that persist data write
to a new directory under ``spark.checkpoint.dir`` and return the data read back from it.
"""
