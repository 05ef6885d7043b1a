"""The tree of conversation beginnings, with totals over each subtree.

A node stands for all conversations that begin with the same turns. It is known
by its depth and 128 bits that combine a digest of each turn and its place, so
the bits of a node's parent follow from its own and its last turn.

Totals are rolled up in bands of a few depths. Each node adds its values to its
ancestors within its band only. The band heads, whose totals are still without
what lies in lower bands, form a smaller tree of their own that is rolled up in
the same way; their complete totals are then added to the band above them. So a
node is copied a few times however deep the tree is, and the rounds grow with
the logarithm of its depth.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.tables import cut_lineage

#: Depths in a band.
BAND = 4
#: Conversations whose ids differ by less than this may be listed in one row.
LISTED = 1024

#: Stands for a missing conversation id while rows are joined.
NO_ID = -(1 << 63)


def place_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv_id, place, n_turns, role, text``: turns numbered from 1 within their conversation.

    Turns are ordered by ``turn``, nulls first, equal ones by role and text. Null
    roles and texts become empty. All rows are sorted into ranges at once, and
    a range continues the count of those before it, so a conversation of any
    length is spread over several tasks.
    """
    empty = F.lit("")
    rows = turns.select(
        F.coalesce(F.col(conv_id).cast("long"), F.lit(NO_ID)).alias("conv"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role).cast("string"), empty).alias("role"),
        F.coalesce(F.col(text).cast("string"), empty).alias("text"),
    )
    order = ["conv", "turn", "role", "text"]
    # These ids count on within a range and grow from range to range.
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("*", F.monotonically_increasing_id().alias("at"))
    held = cut_lineage(sorted_rows.drop("turn").withColumn("part", F.shiftright("at", 33)))
    parts = held.groupBy("conv", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    all_parts = Window.partitionBy("conv")
    before = F.sum("n").over(all_parts.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select("conv", "part", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("shift"), F.sum("n").over(all_parts).alias("n_turns"))
    return held.join(offsets, ["conv", "part"]).select(
        F.nullif("conv", F.lit(NO_ID)).alias("conv_id"), (F.col("at") + F.col("shift")).alias("place"), "n_turns", "role", "text", "part"
    )


def _node(depth: Column, a: Column, b: Column) -> Column:
    return F.struct(depth.cast("long").alias("depth"), a.cast("long").alias("a"), b.cast("long").alias("b"))


def _paths(placed: DataFrame) -> DataFrame:
    """``conv, depth, node, parent, chars, ends`` of each turn; the bits of a node are those of all turns up to it, combined."""
    bits = {name: F.xxhash64(F.lit(name), "place", "role", "text") for name in ("a", "b")}
    rows = placed.select(F.coalesce("conv_id", F.lit(NO_ID)).alias("conv"), "part", "place", "n_turns", F.length("text").alias("chars"), *(bits[n].alias(n) for n in bits))
    parts = rows.groupBy("conv", "part").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begun = parts.select("conv", "part", *(F.coalesce(F.bit_xor(n).over(earlier), F.lit(0)).alias(f"begun_{n}") for n in bits))
    so_far = Window.partitionBy("conv", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.join(begun, ["conv", "part"]).withColumns({f"all_{n}": F.bit_xor(n).over(so_far).bitwiseXOR(F.col(f"begun_{n}")) for n in bits})
    return summed.select(
        "conv",
        F.col("place").alias("depth"),
        _node(F.col("place"), F.col("all_a"), F.col("all_b")).alias("node"),
        _node(F.col("place") - 1, F.col("all_a").bitwiseXOR(F.col("a")), F.col("all_b").bitwiseXOR(F.col("b"))).alias("parent"),
        "chars",
        (F.col("place") == F.col("n_turns")).alias("ends"),
    )


def _with_ancestors(paths: DataFrame, band: int) -> DataFrame:
    """Add ``above``: the node's ancestors up to the nearest band head, which comes first."""
    within = Window.partitionBy("conv", F.floor((F.col("depth") - 1) / band)).orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return paths.withColumn("above", F.collect_list("parent").over(within))


def _added(values: DataFrame, columns: list[str]) -> DataFrame:
    """Sums of ``columns`` per ancestor in ``above``, as ``node`` and ``more_`` columns."""
    return values.select(F.explode("above").alias("node"), *columns).groupBy("node").agg(*(F.sum(c).alias(f"more_{c}") for c in columns))


def _plus(values: DataFrame, more: DataFrame, columns: list[str]) -> DataFrame:
    sums = [(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in columns]
    return values.join(more, "node", "left").select(*(c for c in values.columns if c not in columns), *sums)


def subtree_totals(paths: DataFrame, values: DataFrame, columns: list[str], band: int = BAND) -> DataFrame:
    """``node`` and, for each of ``columns``, the sum of ``values`` over the node and all below it.

    ``paths`` has a row (``conv``, ``depth``, ``node``, ``parent``) for each node
    on the way from the root, at depth 0, to the end of each conversation.
    """
    above = _with_ancestors(paths, band).groupBy("node").agg(F.first("depth").alias("depth"), F.first("above").alias("above"))
    nodes = cut_lineage(values.select("node", *columns).join(above, "node", "left"))
    head = F.coalesce("depth", F.lit(0)) % band == 0
    partial = cut_lineage(_plus(nodes, _added(nodes.filter(~head), columns), columns))
    heads = partial.filter(head)
    if heads.filter("depth > 0").isEmpty():
        return partial.select("node", *columns)
    # On a path, the head before a head is the first of its ancestors.
    upper = _with_ancestors(paths, band).filter(head).select("conv", (F.col("depth") / band).cast("long").alias("depth"), "node", F.col("above")[0].alias("parent"))
    complete = cut_lineage(heads.select("node", "above").join(subtree_totals(upper, heads, columns, band), "node"))
    rest = _plus(partial.filter(~head), _added(complete, columns), columns)
    return rest.select("node", *columns).union(complete.select("node", *columns))


def _end_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: the digest of all conversation ids (``conv_id``) of a node in ascending order, joined by commas.

    A digest can only be taken in order, but ids are first listed many to a
    row, and the rows stream through it, so no list is ever held whole.
    """

    def run(batches):
        node, digest = None, None
        for batch in batches:
            done = []
            for row in zip(*(batch.column(name).to_pylist() for name in ("depth", "a", "b", "ids")), strict=True):
                if row[:3] == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = row[:3], hashlib.sha256()
                digest.update(row[3].encode())
            yield rows(done)
        if node:
            yield rows([(*node, digest.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 3 + [pa.string()]
        columns = [pa.array([row[n] for row in done], kind) for n, kind in enumerate(kinds)]
        return pa.RecordBatch.from_arrays(columns, ["depth", "a", "b", "ends_sha256"])

    listed = ends.filter("conv_id IS NOT NULL").groupBy("node", F.floor(F.col("conv_id") / LISTED).alias("range"))
    ids = listed.agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")).select("node.*", "range", "ids")
    streams = ids.repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "range")
    digests = streams.mapInArrow(run, "depth long, a long, b long, ends_sha256 string")
    return digests.select(_node(F.col("depth"), F.col("a"), F.col("b")).alias("node"), "ends_sha256")


def prefix_tree(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    band: int = BAND,
) -> DataFrame:
    """One row per different beginning of conversations, the empty one included.

    Returns ``conv_id`` (the smallest of the conversations that begin so),
    ``depth`` (turns), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``
    (nodes without children in the subtree), ``saved_tokens`` (characters that
    need no second reading if the subtree's shared turns are read once) and
    ``ends_sha256`` (digest of the ids of the conversations that end here).

    ``conversations`` may list ids of further conversations, without turns. Turns
    are ordered as ``place_turns`` says; repeated rows are turns of their own.
    Rows without an id form one conversation, whose missing id is the smallest
    only where there is no other and isn't part of a digest. Without any
    conversation there is no node.
    """
    placed = place_turns(turns, conv_id, turn, role, text)
    paths = cut_lineage(_paths(placed))
    known = paths.select("conv", F.lit(1).alias("turns"))
    if conversations is not None:
        known = known.union(conversations.select(F.coalesce(F.col(conv_id).cast("long"), F.lit(NO_ID)), F.lit(0)))
    nothing = _node(F.lit(0), F.lit(0), F.lit(0))
    roots = known.groupBy("conv").agg((F.max("turns") == 0).alias("ends")).select(
        "conv", F.lit(0).cast("long").alias("depth"), nothing.alias("node"), F.lit(None).cast(paths.schema["parent"].dataType).alias("parent"), F.lit(0).alias("chars"), "ends"
    )
    members = paths.union(roots).withColumn("conv_id", F.nullif("conv", F.lit(NO_ID)))
    nodes = cut_lineage(
        members.groupBy("node", "parent").agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.max("chars").alias("chars"),
            F.count_if("ends").alias("n_ends"),
        )
    )
    saved = ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")
    # A node has children unless all its conversations end there.
    own = nodes.select("node", (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"), saved)
    totals = subtree_totals(paths, own, ["n_leaves", "saved_tokens"], band)
    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    digests = _end_digests(members.filter("ends").select("node", "conv_id"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    joined = nodes.join(totals, "node").join(children, "node", "left").join(digests, "node", "left").join(parents, "parent", "left")
    return joined.select(
        "conv_id",
        F.col("node.depth").alias("depth"),
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
