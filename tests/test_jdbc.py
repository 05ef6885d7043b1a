import re

import pytest

from quarry.sources.jdbc import key_range_predicates


def _matches(pred: str, v):
    """Evaluate one generated predicate for a key value (None is SQL NULL)."""
    expr = pred.replace('"id"', "v")
    expr = re.sub(r"v IS NOT NULL", "(v is not None)", expr)
    expr = re.sub(r"v IS NULL", "(v is None)", expr)
    expr = expr.replace(" AND ", " and ").replace(" OR ", " or ")
    expr = re.sub(r"v ([<>]=?) (-?\d+)", r"(v is not None and v \1 \2)", expr)
    return eval(expr, {"v": v})


@pytest.mark.parametrize("lower,upper,parts", [(1, 100, 4), (1, 3, 8), (-50, 50, 7), (5, 5, 1)])
def test_ranges_cover_every_key_once(lower, upper, parts):
    preds = key_range_predicates("id", lower, upper, parts)
    assert 1 <= len(preds) <= parts
    for v in [None, lower - 10, lower, (lower + upper) // 2, upper, upper + 10]:
        assert sum(_matches(p, v) for p in preds) == 1, (v, preds)


def test_bad_arguments():
    with pytest.raises(ValueError):
        key_range_predicates("id", 1, 10, 0)
    with pytest.raises(ValueError):
        key_range_predicates("id", 10, 1, 2)
