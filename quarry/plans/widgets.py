"""Widget-table jobs: scans, name filters, identity numbering, constraints and updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampNTZType, VarcharType

from quarry.operators import tables as T
from quarry.operators.relational import contains_text, filter_equals
from quarry.plans.params import most_common
from quarry.sources.catalog import insert_rows, recreate_table
from quarry.sources.tables import fresh_dir, read_table, table_path, table_scan, write_table

# The text the phantom-read scenario searches widget names for.
DEFAULT_NAME_TEXT = "Spanner"


def widgets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "widgets")


def widget_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the widget tables, unordered, as ``SELECT *`` returns them."""
    return table_scan(spark, table_path(data_dir, "widgets"), "widgets")


WIDGET_SCAN_SQL = "SELECT * FROM widgets"


def widgets_by_name(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Widgets whose name equals a value exactly; by default the most common name."""
    w = widgets(spark, data_dir)
    if name is None:
        name = most_common(w, "widget_name")
    return filter_equals(w, "widget_name", name)


_TOP_NAME = """(SELECT widget_name FROM widgets WHERE widget_name IS NOT NULL
   GROUP BY 1 ORDER BY count(*) DESC, widget_name LIMIT 1)"""

WIDGETS_BY_NAME_SQL = f"SELECT * FROM widgets WHERE widget_name = {_TOP_NAME}"


def widgets_name_like(spark: SparkSession, data_dir: str, text: str = DEFAULT_NAME_TEXT) -> DataFrame:
    """Widgets whose name contains a text, the ``LIKE '%text%'`` of the phantom-read scenario."""
    return contains_text(widgets(spark, data_dir), "widget_name", text)


WIDGETS_NAME_LIKE_SQL = "SELECT * FROM widgets WHERE widget_name LIKE '%Spanner%'"


def widget_identity_assign(spark: SparkSession, data_dir: str, after: int = 0) -> DataFrame:
    """Identity numbers after a starting value, in ascending widget_id order over all tables."""
    w = widgets(spark, data_dir)
    numbered = T.assign_identity(w, "widget_id", after, tie_break=["table_name", "widget_name"])
    return numbered.select("widget_id", "table_name", "identity_id")


WIDGET_IDENTITY_ASSIGN_SQL = """
SELECT widget_id, table_name,
       CAST(row_number() OVER (ORDER BY widget_id NULLS LAST, table_name NULLS LAST, widget_name NULLS LAST) AS BIGINT)
         AS identity_id
FROM widgets
"""


def widget_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widget rows that break the primary key or the 100-character name limit."""
    w = widgets(spark, data_dir)
    checked = T.check_constraints(w, "widget_id", {"widget_name": 100})
    return checked.select(
        "widget_id", "table_name",
        F.when(F.col("violation") == "widget_name_too_long", F.lit("name_too_long"))
        .otherwise(F.col("violation")).alias("violation"),
        F.length("widget_name").cast("int").alias("name_length"),
    )


WIDGET_CONSTRAINT_CHECK_SQL = """
WITH w AS (SELECT *, count(*) OVER (PARTITION BY widget_id) AS key_rows FROM widgets)
SELECT widget_id, table_name, 'null_key' AS violation, CAST(length(widget_name) AS INT) AS name_length
FROM w WHERE widget_id IS NULL
UNION ALL SELECT widget_id, table_name, 'duplicate_key', CAST(length(widget_name) AS INT)
FROM w WHERE widget_id IS NOT NULL AND key_rows > 1
UNION ALL SELECT widget_id, table_name, 'name_too_long', CAST(length(widget_name) AS INT)
FROM w WHERE length(widget_name) > 100
"""


def widget_update_where(
    spark: SparkSession, data_dir: str, name: str | None = None, value: int | None = 0, output_dir: str | None = None
) -> DataFrame:
    """Set the quantity of every widget with a given name and write the result elsewhere.

    Defaults: the most common name, set to 0.
    """
    w = widgets(spark, data_dir)
    if name is None:
        name = most_common(w, "widget_name")
    cond = F.col("widget_name") == F.lit(name) if name is not None else F.lit(False)
    updated = T.update_where(w, cond, {"quantity": F.lit(value)})
    out = output_dir or fresh_dir(spark, "widget_update_where")
    return write_table(updated, out)


WIDGET_UPDATE_WHERE_SQL = f"""
SELECT widget_id, table_name, widget_name,
       CASE WHEN widget_name = {_TOP_NAME} THEN 0 ELSE quantity END AS quantity, last_updated
FROM widgets
"""


def widget_update_increment(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    widget_id: int | None = None,
    step: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Raise one widget's quantity by ``step`` and write the result elsewhere.

    Defaults: the widget with the smallest id, in its own table.  An int
    overflow fails the job before anything is written.
    """
    w = widgets(spark, data_dir)
    if widget_id is None:
        first = w.where(F.col("widget_id").isNotNull()).orderBy("widget_id", "table_name").select(
            "widget_id", "table_name"
        ).first()
        if first is not None:
            widget_id, table = first[0], first[1] if table is None else table
    cond = (F.col("table_name") == F.lit(table)) & (F.col("widget_id") == F.lit(widget_id))
    updated = T.update_increment(w, cond, "quantity", step)
    out = output_dir or fresh_dir(spark, "widget_update_increment")
    return write_table(updated, out)


WIDGET_UPDATE_INCREMENT_SQL = """
WITH k AS (SELECT widget_id, table_name FROM widgets WHERE widget_id IS NOT NULL
           ORDER BY widget_id, table_name LIMIT 1)
SELECT w.widget_id, w.table_name, w.widget_name,
       CASE WHEN w.widget_id = k.widget_id AND w.table_name = k.table_name THEN w.quantity + 1 ELSE w.quantity END
         AS quantity,
       w.last_updated
FROM widgets w, k
"""


NAME_MAX = 100

#: The inventory table as declared on the host.
WIDGETS_TABLE = StructType(
    [
        StructField("WidgetID", IntegerType()),
        StructField("WidgetName", VarcharType(NAME_MAX)),
        StructField("Quantity", IntegerType()),
        StructField("LastUpdated", TimestampNTZType()),
    ]
)


def widget_table_rebuild(
    spark: SparkSession, data_dir: str, table: str = "rebuilt_widgets", output_root: str | None = None
) -> DataFrame:
    """Drop and recreate the inventory table, then insert all widgets by name and quantity.

    Ids are generated in the order of the exported ones and the time of the
    insert fills ``LastUpdated``. Rows whose name is too long go to a
    ``quarantine`` folder beside the table's files. A second run leaves the
    same rows, in new files.
    """
    root = output_root or fresh_dir(spark, "widget_table_rebuild")
    too_long = F.coalesce(F.length("widget_name") > NAME_MAX, F.lit(False))
    exported = widgets(spark, data_dir)
    write_table(exported.where(too_long), f"{root}/quarantine", mode="append")
    recreate_table(spark, table, WIDGETS_TABLE, root)
    named = exported.where(~too_long).select("widget_id", F.col("widget_name").alias("WidgetName"), F.col("quantity").alias("Quantity"))
    return insert_rows(spark, table, named, {"LastUpdated": F.localtimestamp()}, identity="WidgetID", order="widget_id")
