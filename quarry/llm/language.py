"""Language identification with interpolated Kneser-Ney models over characters."""

from __future__ import annotations

import pickle
import uuid
from collections import OrderedDict
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quarry.llm.blocks import text_blocks
from quarry.sources.tables import cut_lineage, fresh_dir, table_path

ORDER = 4
CHAR_BITS = 12
DISCOUNT = 0.75
UNKNOWN = "und"

#: One labelled text in so many is left out at first, to learn how many bits texts of a known language take.
LEFT_OUT = 5
#: A text is rejected if it exceeds its language's usual bits by so many times as much as this share of those does.
KEPT_SHARE, MARGIN = 0.999, 3.0
#: Bits per character vary more in short texts: twice as much at this many characters as in very long ones.
SHORT_TEXT = 100
#: The allowance in bits where no text was left out.
USUAL_EXCESS = 0.5
#: Bytes of models that a task keeps in memory; others are read again when their turn comes.
MODEL_BYTES = 300 << 20
#: Characters that count at most towards the certainty of a prediction.
CERTAIN_CHARS = 40

BLOCK_BYTES = 1 << 20


@cache
def _classes() -> np.ndarray:
    """Class of each character below 65536: 0 for what is no letter, else its lower-case form folded to 12 bits."""
    folded = np.zeros(1 << 16, dtype=np.int64)
    for code in range(1 << 16):
        if chr(code).isalpha():
            folded[code] = 1 + ord(chr(code).lower()[0]) % ((1 << CHAR_BITS) - 1)
    return folded


def _characters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Character classes of all texts in a row and the number of the text each belongs to.

    Each text starts with one gap, and whatever lies between letters counts as one gap.
    """
    codes = [np.frombuffer((" " + (text or "")).encode("utf-32-le", "surrogatepass"), dtype=np.uint32) for text in texts]
    owner = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
    joined = np.concatenate(codes) if codes else np.zeros(0, dtype=np.uint32)
    # Letters beyond 65535 fold like the others; there are few of them, so they are looked up one by one.
    values = _classes()[np.minimum(joined, 0xFFFF)]
    for at in np.nonzero(joined > 0xFFFF)[0]:
        values[at] = 1 + int(joined[at]) % ((1 << CHAR_BITS) - 1) if chr(joined[at]).isalpha() else 0
    kept = values > 0
    kept[1:] |= values[:-1] > 0
    kept[np.flatnonzero(np.diff(owner, prepend=-1))] = True
    return values[kept], owner[kept]


def _sequences(values: np.ndarray) -> np.ndarray:
    """The last ``ORDER`` characters up to each position, packed into one integer with the newest lowest."""
    packed = values.copy()
    for back in range(1, ORDER):
        packed[back:] |= values[:-back] << (CHAR_BITS * back)
    return packed


def count_sequences(labelled: DataFrame, text: str, lang: str) -> DataFrame:
    """``lang, sequence, found, fitted`` over all rows: how often each language has each sequence of characters.

    ``fitted`` counts those in texts that aren't left out.
    """

    def run(batches):
        for block in text_blocks(batches, "text", 4 * BLOCK_BYTES):
            values, owner = _characters(block.column("text").to_pylist())
            codes = block.column("lang").dictionary_encode()
            names, sequences = codes.dictionary.to_pylist(), _sequences(values)
            which, fits = np.asarray(codes.indices)[owner], ~np.asarray(block.column("left_out"))[owner]
            for number, name in enumerate(names):
                mine = which == number
                at, keys = pd.factorize(sequences[mine])
                found, fitted = np.bincount(at), np.bincount(at, fits[mine]).astype(np.int64)
                columns = [pa.array([name] * len(keys), pa.string()), *map(pa.array, (keys, found, fitted))]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "sequence", "found", "fitted"])

    rows = labelled.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    counted = rows.withColumn("left_out", left_out("text")).mapInArrow(run, "lang string, sequence long, found long, fitted long")
    return counted.groupBy("lang", "sequence").agg(F.sum("found").alias("found"), F.sum("fitted").alias("fitted"))


def left_out(text: str) -> Column:
    """One text in ``LEFT_OUT``, chosen by a checksum, so that equal texts are treated alike."""
    return F.crc32(F.col(text).cast("binary")) % LEFT_OUT == 0


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys`` and whether they are there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _per_key(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, inverse = np.unique(keys, return_inverse=True)
    return found, np.bincount(inverse, weights=weights)


class CharacterModel:
    """One language's interpolated Kneser-Ney model, held in sorted arrays of packed sequences.

    The longest sequences use their counts, shorter ones the number of
    different characters seen before them. Each level keeps the discounted
    share of its sequences and, per context, the weight of the next shorter
    level.
    """

    def __init__(self, sequences: np.ndarray, found: np.ndarray) -> None:
        order = np.argsort(sequences)
        keys, counts = sequences[order], found[order].astype(float)
        self.levels = []
        for length in range(ORDER, 0, -1):
            contexts, total = _per_key(keys >> CHAR_BITS, counts)
            kinds = np.bincount(np.searchsorted(contexts, keys >> CHAR_BITS))
            share = (counts - DISCOUNT) / total[np.searchsorted(contexts, keys >> CHAR_BITS)]
            self.levels.append((keys, share, contexts, DISCOUNT * kinds / total))
            shorter = keys & ((1 << (CHAR_BITS * (length - 1))) - 1)
            keys, counts = _per_key(shorter, np.ones(len(shorter)))
        self.size = sum(part.nbytes for level in self.levels for part in level)

    def probability(self, sequences: np.ndarray) -> np.ndarray:
        """Probability of the newest character of each sequence given the ones before it."""
        total, weight = np.zeros(len(sequences)), np.ones(len(sequences))
        for depth, (keys, share, contexts, passed) in enumerate(self.levels):
            wanted = sequences & ((1 << (CHAR_BITS * (ORDER - depth))) - 1)
            at, there = _find(keys, wanted)
            total += np.where(there, weight * share[at], 0.0)
            at, there = _find(contexts, wanted >> CHAR_BITS)
            weight = np.where(there, weight * passed[at], weight)
        return total + weight / (1 << CHAR_BITS)


class ModelShelf:
    """Models read from a shared folder, the last used ones kept in memory up to a number of bytes."""

    def __init__(self) -> None:
        self.models: OrderedDict[str, CharacterModel] = OrderedDict()

    def get(self, path: str) -> CharacterModel:
        if path not in self.models:
            folder, name = path.rsplit("/", 1)
            store, root = fs.FileSystem.from_uri(folder)
            with store.open_input_stream(f"{root}/{name}", compression=None) as file:
                self.models[path] = pickle.loads(file.read())
        self.models.move_to_end(path)
        while len(self.models) > 1 and sum(model.size for model in self.models.values()) > MODEL_BYTES:
            self.models.popitem(last=False)
        return self.models[path]


SHELF = ModelShelf()


def save_models(counts: DataFrame, folder: str) -> list[Row]:
    """``lang, whole, fitted`` of each language: files with models of all its texts and of those not left out.

    Each language is one task, whose memory grows with the different sequences
    of its writing and not with the texts.
    """

    def save(key, table):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        paths = []
        for column in ("found", "fitted"):
            found = np.asarray(table.column(column))
            name = f"{uuid.uuid4().hex}.model" if found.any() else None
            if name:
                with store.open_output_stream(f"{root}/{name}", compression=None) as file:
                    file.write(pickle.dumps(CharacterModel(np.asarray(table.column("sequence"))[found > 0], found[found > 0])))
            paths.append(name and f"{folder}/{name}")
        return pa.table([[key[0].as_py()], *([path] for path in paths)], ["lang", "whole", "fitted"])

    return cut_lineage(counts.groupBy("lang").applyInArrow(save, "lang string, whole string, fitted string")).orderBy("lang").collect()


@dataclass
class LanguageModels:
    """The languages by name, the file of each one's model, its usual bits per character and the excess allowed."""

    names: list[str]
    files: list[str]
    usual: list[float] = field(default_factory=list)
    excess: float = USUAL_EXCESS

    def cross_entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text (rows) in each language (columns), and the letters and gaps counted.

        One language's model is looked at after another, for the different sequences of all texts.
        """
        values, owner = _characters(texts)
        # The gap that opens a text is no evidence.
        scored = np.diff(owner, prepend=-1) == 0
        sequences, owner = self._without_neighbours(_sequences(values), owner)[scored], owner[scored]
        length = np.bincount(owner, minlength=len(texts))
        at, kinds = pd.factorize(sequences)
        totals = []
        for path in self.files:
            bits = -np.log2(SHELF.get(path).probability(kinds))
            totals.append(np.bincount(owner, weights=bits[at], minlength=len(texts)) / np.maximum(length, 1))
        return np.stack(totals, axis=1), length

    @staticmethod
    def _without_neighbours(sequences: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """The first characters of a text don't see the text before it."""
        begins = np.flatnonzero(np.diff(owner, prepend=-1))
        for offset in range(ORDER - 1):
            at = begins + offset
            at = at[at < len(owner)]
            at = at[owner[at] == owner[np.maximum(at - offset, 0)]]
            sequences[at] &= (1 << (CHAR_BITS * (offset + 1))) - 1
        return sequences

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, certainty from 0 to 1 and acceptance of each text."""
        letters = np.array([any(c.isalpha() for c in text or "") for text in texts], dtype=bool)
        if not self.names or not texts:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), dtype=bool)
        cost, length = self.cross_entropies(texts)
        best = cost.argmin(axis=1)
        lowest = cost[np.arange(len(texts)), best]
        odds = np.exp2(-(cost - lowest[:, None]) * np.minimum(length, CERTAIN_CHARS)[:, None])
        accepted = letters & (excess_bits(lowest, length, np.array(self.usual)[best]) <= self.excess)
        names = [self.names[b] if has else UNKNOWN for b, has in zip(best, letters, strict=True)]
        return names, np.where(letters, 1 / odds.sum(axis=1), 0.0), accepted


def excess_bits(bits: np.ndarray, length: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """By how much texts exceed the usual bits per character, made comparable over all lengths."""
    return (bits - usual) / (1 + np.sqrt(SHORT_TEXT / np.maximum(length, 1)))


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModels:
    """Models of all languages of ``labelled``, from all character sequences of its rows with a text and a language.

    What is usual is learnt from texts that the models used for it don't know:
    per language the bits per character, and over all by how much a text exceeds
    them. Only one row per language reaches the driver. Without labelled rows there are no languages.
    """
    spark = labelled.sparkSession
    saved = save_models(count_sequences(labelled, text, lang), fresh_dir(spark, "language_models"))
    known = [row for row in saved if row.fitted]
    fitted = LanguageModels([row.lang for row in known], [row.fitted for row in known])

    def run(batches):
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            cost, length = fitted.cross_entropies(block.column("text").to_pylist())
            best = cost.argmin(axis=1)
            columns = [pa.array(np.array(fitted.names, dtype=object)[best], pa.string()), pa.array(cost.min(axis=1)), pa.array(length)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "bits", "length"])

    usual, excess = {}, None
    if known:
        texts = labelled.select(F.col(text).cast("string").alias("text"), F.col(lang).alias("lang")).dropna().filter(left_out("text")).select("text")
        scores = cut_lineage(texts.mapInArrow(run, "lang string, bits double, length long").filter("length > 0"))
        usual = {row[0]: row[1] for row in scores.groupBy("lang").agg(F.sum(F.col("bits") * F.col("length")) / F.sum("length")).collect()}
        means = F.create_map(*[F.lit(part) for pair in usual.items() for part in pair]) if usual else None
        if usual:
            over = (F.col("bits") - means[F.col("lang")]) / (1 + F.sqrt(SHORT_TEXT / F.col("length")))
            excess = scores.agg(F.percentile_approx(over, KEPT_SHARE, 10_000)).first()[0]
    typical = sum(usual.values()) / len(usual) if usual else float(CHAR_BITS)
    allowed = MARGIN * max(excess, 0.0) if excess else USUAL_EXCESS
    return LanguageModels([row.lang for row in saved], [row.whole for row in saved], [usual.get(row.lang, typical) for row in saved], max(allowed, USUAL_EXCESS))


def predict_languages(docs: DataFrame, models: LanguageModels, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` of every document, from its text alone.

    The language is that with the fewest bits per character. A text isn't
    accepted if it takes many more bits than labelled texts do that the models
    hadn't seen. A null text or one without a letter is ``und``, scores 0 and isn't
    accepted. Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches):
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            names, score, accepted = shared.value.predict(block.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(accepted)],
                ["doc_id", "lang_pred", "score", "accepted"],
            )

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double, accepted boolean")


def held_out(doc_id: str = "doc_id"):
    """One document in five, chosen by a checksum of its id, from which nothing is learnt."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def keep_known_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents in one of the languages that ``lang`` names for the others, with all their columns.

    Each row is judged by its own text, whatever its id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_languages(docs.filter(~held_out(doc_id)), text, lang))

    def run(batches):
        for block in text_blocks(batches, text, BLOCK_BYTES):
            *_, accepted = shared.value.predict(block.column(text).to_pylist())
            yield block.filter(pa.array(accepted))

    return docs.mapInArrow(run, docs.schema)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every row of ``documents``; one row in five is held out to measure accuracy."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    models = learn_languages(docs.filter(~held_out()))
    chosen = predict_languages(docs, models)
    return chosen.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
