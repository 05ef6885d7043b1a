"""Quality rules for documents: repetition within a text, and lines that a whole host repeats.

Everything here is a Spark expression or a join; no Python runs on executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.row_ids import row_key
from quarry.sources.tables import fresh_dir, table_path, write_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"

#: A text fails with fewer words than this, or with a larger share of words in repeated windows.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8

#: A line is boilerplate of its host if more than this share of the host's documents hold it. The
#: number only keeps a few chance repeats on a small host from counting.
MAX_LINE_SHARE = 0.01
MAX_LINE_DOCUMENTS = 4
#: A document is depleted if less than this share of its characters is left without such lines.
MIN_SHARE_LEFT = 0.3


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, also inside nested lambdas."""
    return F.transform(F.array(value), body)[0]


def _covered(starts: Column) -> Column:
    """Words covered by the windows that begin at these ascending word numbers."""
    begin = F.struct(F.lit(0).alias("covered"), F.lit(-WINDOW_WORDS).alias("last"))
    return F.aggregate(
        starts,
        begin,
        lambda seen, at: F.struct(
            (seen["covered"] + F.least(F.lit(WINDOW_WORDS), at - seen["last"])).alias("covered"), at.alias("last")
        ),
        lambda seen: seen["covered"],
    )


def _windows(words: Column) -> Column:
    """A hash of each run of eight words, in order.

    Hashes of single words are combined over one, two and four places, which
    costs three hashes a word however long the words are.
    """
    joined = lambda hashes, step: F.transform(hashes, lambda h, at: F.xxhash64(h, F.get(hashes, at + step)))
    single = F.transform(words, lambda word: F.xxhash64(word))
    eight = _let(single, lambda a: _let(joined(a, 1), lambda b: _let(joined(b, 2), lambda c: joined(c, 4))))
    return F.slice(eight, F.lit(1), F.size(words) - (WINDOW_WORDS - 1))


def _repeated_words(words: Column) -> Column:
    """Words inside a window of eight words that the text holds twice or more."""

    def among(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        repeats = lambda rows: F.filter(
            rows,
            lambda row, k: (F.get(rows, k - 1)["h"] == row["h"]) | (F.get(rows, k + 1)["h"] == row["h"]),
        )
        starts = _let(placed, lambda rows: F.sort_array(F.transform(repeats(rows), lambda row: row["at"])))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_covered(starts))

    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(_let(_windows(words), among))


def text_measures(text: Column) -> Column:
    """Counts over the words of a text, as one struct; all are 0 for a null or empty text.

    ``n_words``; ``word_chars``: code points in words; ``n_symbols``: characters
    of ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier
    line; ``n_repeat_words``: words in eight-word windows found at least twice.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), _has_word)
    words = F.filter(F.split(text, WHITE_SPACE, -1), lambda word: word != "")
    n_dup_lines = _let(lines, lambda held: F.size(held) - F.size(F.array_distinct(held)))
    return _let(
        words,
        lambda held: F.struct(
            F.size(held).cast("long").alias("n_words"),
            F.length(F.array_join(held, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            n_dup_lines.cast("long").alias("n_dup_lines"),
            _repeated_words(held).cast("long").alias("n_repeat_words"),
        ),
    )


def _has_word(line: Column) -> Column:
    return F.ltrim(line, F.lit(SPACES)) != ""


def line_key(line: Column) -> Column:
    """Hash of a line without regard to case and to white space around it."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(SPACES))))


def _lines(docs: DataFrame, doc_id: str, text: str, host: str) -> DataFrame:
    """Each line with a word of each document with its characters and the document's signature.

    The signature is a hash of the document's whole set of lines. Only copies
    share it, so a copied article counts as one document and its lines aren't
    mistaken for boilerplate, while pages that differ in any line all count.
    """
    held = F.transform(
        F.filter(F.split(F.col(text), "\n", -1), _has_word),
        lambda line: F.struct(line_key(line).alias("line"), F.length(line).alias("chars")),
    )
    signed = _let(
        held,
        lambda rows: _let(
            F.xxhash64(F.sort_array(F.array_distinct(rows["line"]))),
            lambda whole: F.transform(rows, lambda row: F.struct(row["line"], row["chars"], whole.alias("signature"))),
        ),
    )
    # An outer explode: the plain one would also evaluate the array in a filter before it.
    return (
        docs.select(row_key(doc_id, text, host).alias("doc"), F.coalesce(F.col(host), F.lit("")).alias("host"), F.explode_outer(signed).alias("row"))
        .select("doc", "host", "row.*")
        .filter("line IS NOT NULL")
    )


def frequent_lines(
    docs: DataFrame,
    lines: DataFrame,
    host: str = "source",
    max_documents: int = MAX_LINE_DOCUMENTS,
    max_share: float = MAX_LINE_SHARE,
) -> DataFrame:
    """``host, line`` of the lines that more different documents of a host hold than both limits allow."""
    per_host = docs.groupBy(F.coalesce(F.col(host), F.lit("")).alias("host")).agg(F.count("*").alias("documents"))
    found = lines.select("host", "line", "signature").distinct().groupBy("host", "line").agg(F.count("*").alias("found"))
    return (
        found.filter(F.col("found") > max_documents)
        .join(per_host, "host")
        .filter(F.col("found") > max_share * F.col("documents"))
        .select("host", "line")
    )


def _verdicts(docs: DataFrame, doc_id: str, text: str, host: str, max_documents: int, max_share: float) -> DataFrame:
    """The result of ``judge_documents`` with ``doc``, a key that tells rows apart whose id is missing or shared."""
    lines = write_table(_lines(docs, doc_id, text, host), fresh_dir(docs.sparkSession, "host_lines"))
    frequent = frequent_lines(docs, lines, host, max_documents, max_share).withColumn("frequent", F.lit(True))
    gone = F.when(F.col("frequent"), F.col("line"))
    left = (
        lines.join(frequent, ["host", "line"], "left")
        .groupBy("doc")
        .agg(
            (F.sum(F.when(gone.isNull(), F.col("chars")).otherwise(0)) / F.sum("chars")).alias("share_left"),
            F.collect_set(gone).alias("gone"),
        )
        .filter(F.size("gone") > 0)
    )
    keyed = docs.select(F.col(doc_id).alias("doc_id"), row_key(doc_id, text, host).alias("doc"), text_measures(F.col(text)).alias("m"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        keyed.select("doc_id", "doc", "m.*")
        .withColumn("base_failed", failed)
        .join(left, "doc", "left")
        .withColumn("share_left", F.coalesce("share_left", F.lit(1.0)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("share_left") >= MIN_SHARE_LEFT))
    )


def judge_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    host: str = "source",
    max_documents: int = MAX_LINE_DOCUMENTS,
    max_share: float = MAX_LINE_SHARE,
) -> DataFrame:
    """Measures and verdict of every document.

    Returns one row per row of ``docs``: ``doc_id``, the counts of
    ``text_measures``, ``base_failed`` (too few or too many repeated words),
    ``share_left`` (of its characters once the host's frequent lines are gone),
    ``gone`` (hashes of those lines, null without any) and ``kept``. Null texts
    count as empty and fail; a null host is a host of its own; repeated rows
    get equal verdicts; other columns are ignored.
    """
    return _verdicts(docs, doc_id, text, host, max_documents, max_share).drop("doc")


def keep_good_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """The documents that ``judge_documents`` keeps, without their host's frequent lines.

    All columns are returned and only ``text`` changes. Documents without such
    lines keep their text to the byte.
    """
    judged = _verdicts(docs, doc_id, text, host, MAX_LINE_DOCUMENTS, MAX_LINE_SHARE).filter("kept")
    verdicts = judged.groupBy("doc").agg(F.first("gone").alias("gone")).select(F.struct("doc", "gone").alias("__verdict"))
    gone = F.col("__verdict.gone")
    spared = F.filter(
        F.split(F.col(text), "\n", -1), lambda line: ~_has_word(line) | ~F.array_contains(gone, line_key(line))
    )
    return (
        docs.join(verdicts, row_key(doc_id, text, host) == F.col("__verdict.doc"))
        .withColumn(text, F.when(gone.isNull(), F.col(text)).otherwise(F.array_join(spared, "\n")))
        .select(*docs.columns)
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every row of ``documents``."""
    return judge_documents(spark.read.parquet(table_path(data_dir, "documents"))).drop("gone")
