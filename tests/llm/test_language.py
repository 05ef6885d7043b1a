"""Character models against a plain Kneser-Ney, and many languages at once."""

import random
from collections import Counter

import numpy as np
import pytest

from quarry.llm import language
from quarry.llm.language import CHAR_BITS, DISCOUNT, ORDER, CharacterModel, learn_languages, predict_languages


def plain_probability(grams: Counter, gram: tuple) -> float:
    """Interpolated Kneser-Ney written out: counts at the top, numbers of different characters before a sequence below."""
    if not gram:
        return 1 / (1 << CHAR_BITS)
    context = [g for g in grams if g[:-1] == gram[:-1]]
    total = sum(grams[g] for g in context)
    shorter = Counter({g[1:]: 0 for g in grams})
    for g in grams:
        shorter[g[1:]] += 1
    below = plain_probability(shorter if len(gram) > 1 else Counter(), gram[1:])
    if not total:
        return below
    return max(grams[gram] - DISCOUNT, 0) / total + DISCOUNT * len(context) / total * below


def test_probabilities_equal_a_plain_kneser_ney():
    text = random.Random(1).choices(range(1, 5), k=300)
    grams = Counter(tuple(text[n : n + ORDER]) for n in range(len(text) - ORDER + 1))
    pack = lambda gram: sum(c << (CHAR_BITS * (ORDER - 1 - n)) for n, c in enumerate(gram))
    model = CharacterModel(np.array([pack(g) for g in grams]), np.array(list(grams.values())))
    wanted = [*list(grams)[:40], (1, 1, 1, 9), (9, 9, 9, 9), (9, 1, 2, 3), (1, 2, 9, 1)]
    found = model.probability(np.array([pack(g) for g in wanted]))
    assert found == pytest.approx([plain_probability(grams, g) for g in wanted])


def made_up(rng: random.Random, letters: str) -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(60))


def test_many_languages_fit_into_little_memory(spark, monkeypatch):
    monkeypatch.setattr(language, "MODEL_BYTES", 1 << 20)
    rng = random.Random(5)
    letters = {f"l{n:03}": "".join(chr(0x4E00 + 30 * n + k) for k in range(30)) for n in range(200)}
    rows = [(n, made_up(rng, letters[name]), name) for name in letters for n in range(6)]
    models = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert models.names == sorted(letters)
    test = [(n, made_up(rng, letters[name])) for n, name in enumerate(letters)]
    found = {r.doc_id: r.lang_pred for r in predict_languages(spark.createDataFrame(test, "doc_id long, text string"), models).collect()}
    assert [found[n] for n in range(200)] == list(letters)


def test_rare_sequences_count(spark):
    """A text of characters that each came up once is as much at home as one of frequent ones."""
    signs = [chr(0x3400 + n) for n in range(3000)]
    rows = [(0, "".join(signs), "rare"), (1, "".join(signs[::-1]), "rare"), (2, "abcab cabba " * 3000, "other")]
    models = learn_languages(spark.createDataFrame(rows * 2, "doc_id long, text string, lang string"))
    found = predict_languages(spark.createDataFrame([(0, "".join(signs[500:900]))], "doc_id long, text string"), models).first()
    assert found.lang_pred == "rare"


def test_other_writing_is_rejected_and_own_texts_are_kept(spark):
    rng = random.Random(6)
    labelled = [(n, made_up(rng, letters), name) for n in range(150) for name, letters in (("a", "aeioutnsr"), ("b", "äöühkmpl"))]
    models = learn_languages(spark.createDataFrame(labelled, "doc_id long, text string, lang string"))
    test = [(n, made_up(rng, "aeioutnsr" if n % 2 else "äöühkmpl")) for n in range(200)] + [(n, made_up(rng, "zxwvqjбгд")) for n in range(200, 250)]
    found = {r.doc_id: r.accepted for r in predict_languages(spark.createDataFrame(test, "doc_id long, text string"), models).collect()}
    assert all(found[n] for n in range(200)) and not any(found[n] for n in range(200, 250))


def test_without_labels_everything_is_unknown(spark):
    rows = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string")
    models = learn_languages(rows)
    assert [(r.lang_pred, r.accepted) for r in predict_languages(rows, models).collect()] == [("und", False)] * 2
