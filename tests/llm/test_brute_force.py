"""Digests, fingerprints, components and shares against plain versions, on made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash

from quarry.llm import chat, line_quality, near_vectors, packing, simhash
from quarry.llm.tokens import tokenizer_json

RANDOM = random.Random(21)


def components(nodes: list, linked) -> dict:
    """Smallest node reachable from each one, by spreading until nothing changes."""
    group = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and group[a] > group[b]:
                    group[a], changed = group[b], True
                elif linked(a, b) and group[b] > group[a]:
                    group[b], changed = group[a], True
    return group


def test_digests_of_conversations(spark):
    texts = ["", "hello there", "<|end|>\n", "<!|", "é🙂", "a\nb", None]
    rows = [(conv, turn, RANDOM.choice(["user", "assistant", "assistant", None]), RANDOM.choice(texts)) for conv in range(40) for turn in range(RANDOM.randint(1, 7))]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    whole = {r.conv_id: r.formatted for r in formatted.collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in range(40):
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        learnt = "".join(text for role, text in turns if role == "assistant")
        expected = (len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)), len(learnt), sha(learnt), len(whole[conv]))
        assert tuple(found[conv])[1:] == expected


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_their_groups(spark):
    words = ["".join(RANDOM.choices("abcdeÄé", k=4)).title() for _ in range(60)]
    texts = ["", " \n", "one", "Two words"]
    for _ in range(25):
        base = RANDOM.choices(words, k=120)
        for changes in range(4):
            copy = list(base)
            for at in RANDOM.sample(range(120), changes):
                copy[at] = RANDOM.choice(words)
            texts.append(" ".join(copy))
    bits = {n: plain_fingerprint(text) for n, text in enumerate(texts)}
    group = components(list(bits), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 3)
    found = simhash.group_by_fingerprint(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {n: (f"{bits[n]:016x}", group[n]) for n in bits}
    assert len(set(group.values())) < len(texts) - 5


def test_groups_of_vectors(spark):
    rng = np.random.default_rng(9)
    steps = np.cumsum(rng.normal(size=(150, 8)) * 0.25, axis=0)
    unit = steps / np.linalg.norm(steps, axis=1, keepdims=True)
    ids = RANDOM.sample(range(1000), 150)
    linked = {(a, b) for i, a in enumerate(ids) for j, b in enumerate(ids) if i != j and unit[i] @ unit[j] >= 0.9}
    group = components(ids, lambda a, b: (a, b) in linked)
    given = spark.createDataFrame([(n, v.tolist()) for n, v in zip(ids, steps, strict=True)], "vec_id long, embedding array<double>")
    found = near_vectors.group_near_vectors(given).collect()
    links = Counter(a for a, _ in linked)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {n: (links[n], group[n], group[n] == n) for n in ids}
    assert 1 < len(set(group.values())) < 100


def test_share_of_text_left_without_common_lines(spark):
    lines = [f"shared line number {n}" for n in range(4)]
    docs = {n: [" ".join(RANDOM.choices("abcdefgh", k=30)) + f" {n}", *RANDOM.sample(lines, RANDOM.randint(0, 3))] for n in range(60)}
    held = defaultdict(set)
    for n, of_doc in docs.items():
        for line in of_doc:
            held[line].add(n)
    rows = [(n, "\n".join(of_doc), "h") for n, of_doc in docs.items()]
    found = line_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for row in found.collect():
        left = sum(len(line) for line in docs[row.doc_id] if len(held[line]) <= 4)
        assert abs(row.share_left - left / sum(map(len, docs[row.doc_id]))) < 1e-9


def test_sequences_are_nearly_full(spark):
    rows = [(n, " ".join(RANDOM.choices(["some", "words", "of", "text"], k=RANDOM.randint(5, 700)))) for n in range(400)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_json(), length=256)
    used = pieces.groupBy("sequence_id").sum("length").collect()
    assert sum(row[1] for row in used) > 0.95 * 256 * (len(used) - 1)
