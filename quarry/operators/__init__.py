"""DataFrame-to-DataFrame operators.

Each operator is a plain function over DataFrames.  None of them collects
data to the driver; joins, aggregates and windows are left to Catalyst and
adaptive query execution.
"""
