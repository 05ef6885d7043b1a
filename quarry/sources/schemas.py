"""Declared schemas of the exported tables.

Every reader applies one of these schemas instead of inferring one, so a file
with a drifting type fails loudly rather than silently changing a result.
All times are timestamps without time zone.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


CUSTOMER_DIRECTORY = _schema(
    ("customer_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("company_name", StringType()),
    ("email_address", StringType()),
    ("modified_ts", TimestampNTZType()),
)

CALL_LOG = _schema(
    ("call_id", LongType()),
    ("ts", TimestampNTZType()),
    ("cache_epoch", IntegerType()),
    ("session_id", LongType()),
    ("proc_name", StringType()),
    ("param_value", StringType()),
    ("sql_text", StringType()),
    ("rows_returned", LongType()),
    ("duration_ms", DoubleType()),
)

CACHED_PLANS = _schema(
    ("plan_handle", StringType()),
    ("cacheobjtype", StringType()),
    ("objtype", StringType()),
    ("usecounts", IntegerType()),
    ("size_in_bytes", IntegerType()),
    ("created_ts", TimestampNTZType()),
    ("snapshot_ts", TimestampNTZType()),
)

PLAN_TEXT = _schema(
    ("plan_handle", StringType()),
    ("dbid", IntegerType()),
    ("text", StringType()),
)

WIDGETS = _schema(
    ("widget_id", LongType()),
    ("table_name", StringType()),
    ("widget_name", StringType()),
    ("quantity", IntegerType()),
    ("last_updated", TimestampNTZType()),
)

TXN_LOG = _schema(
    ("stmt_id", LongType()),
    ("txn_id", LongType()),
    ("level", IntegerType()),
    ("op", StringType()),
    ("status", StringType()),
    ("start_ts", TimestampNTZType()),
    ("end_ts", TimestampNTZType()),
    ("table_name", StringType()),
    ("predicate", StringType()),
    ("row_key", LongType()),
    ("name", StringType()),
    ("quantity", IntegerType()),
)

LEASES = _schema(
    ("lease_id", LongType()),
    ("session_id", LongType()),
    ("app", StringType()),
    ("opened_ts", TimestampNTZType()),
    ("closed_ts", TimestampNTZType()),
    ("requested_level", IntegerType()),
    ("level_at_open", IntegerType()),
    ("level_at_close", IntegerType()),
)

SESSIONS = _schema(
    ("session_id", LongType()),
    ("login_name", StringType()),
    ("host_name", StringType()),
    ("program_name", StringType()),
    ("status", StringType()),
    ("transaction_isolation_level", IntegerType()),
    ("last_request_start_ts", TimestampNTZType()),
)

PROCEDURES = _schema(
    ("proc_name", StringType()),
    ("schema_name", StringType()),
    ("param_name", StringType()),
    ("param_type", StringType()),
    ("param_max_length", IntegerType()),
    ("lookup_table", StringType()),
    ("lookup_column", StringType()),
    ("definition", StringType()),
)

SCHEMAS = {
    "customer_directory": CUSTOMER_DIRECTORY,
    "call_log": CALL_LOG,
    "cached_plans": CACHED_PLANS,
    "plan_text": PLAN_TEXT,
    "widgets": WIDGETS,
    "txn_log": TXN_LOG,
    "leases": LEASES,
    "sessions": SESSIONS,
    "procedures": PROCEDURES,
}
