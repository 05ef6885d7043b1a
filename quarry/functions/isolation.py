"""Isolation-level codes as a session view reports them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Isolation-level codes of a session or transaction and their names.
LEVEL_NAMES = {
    0: "Unspecified",
    1: "ReadUncommitted",
    2: "ReadCommitted",
    3: "RepeatableRead",
    4: "Serializable",
    5: "Snapshot",
}

SERIALIZABLE = 4
READ_COMMITTED = 2


def decode_isolation(code: Column) -> Column:
    """The name of an isolation code; an unknown code or NULL gives NULL."""
    out = None
    for value, name in LEVEL_NAMES.items():
        out = F.when(code == value, F.lit(name)) if out is None else out.when(code == value, F.lit(name))
    return out


def flag_serializable(code: Column) -> Column:
    """'Serializable' for code 4, 'Other' for anything else, NULL included."""
    return F.when(code == SERIALIZABLE, F.lit("Serializable")).otherwise(F.lit("Other"))
