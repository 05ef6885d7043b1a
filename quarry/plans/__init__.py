"""Jobs: each reads the exported tables from a data folder and returns a DataFrame.

A job is a function of ``(spark, data_dir, **parameters)``.  Parameters that
a caller leaves out are derived from the tables themselves with a small
aggregate (for example the most common email), so every job exercises real
data.  Some jobs keep a SQL text beside them that states the same result for
an independent engine; the tests compare the two.
"""
