"""Operators against plain computations over all rows or pairs, on random texts made for the test."""

import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from rinkflow.llm.decontaminate import test_passages as find_test_passages
from rinkflow.llm.near_copies import near_copies
from rinkflow.llm.personal_data import find_personal_data
from rinkflow.llm.repeated_bytes import repeated_bytes
from rinkflow.llm.secrets import find_secrets
from rinkflow.llm.similar_vectors import similar_vectors


def components(ids, linked):
    """Smallest id that links reach from each id; ``linked`` judges every pair."""
    lowest = {i: i for i in ids}
    pairs = [(a, b) for a in ids for b in ids if a < b and linked(a, b)]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if lowest[a] != lowest[b]:
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
                changed = True
    return lowest


def edited_texts(seed, texts, words):
    """Groups of texts that differ in more and more words, so that some pairs lie just above the threshold and some below."""
    rng = random.Random(seed)
    out = []
    while len(out) < texts:
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(1, words))]
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, 2 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = f"W{rng.randrange(3000)}"
            out.append(" ".join(copy))
    return out[:texts]


@pytest.mark.parametrize("words", [60, 2500])
def test_near_copies(spark, words):
    texts = dict(enumerate(edited_texts(words, 150, words) + [None, "", " "]))
    sets = {}
    for i, text in texts.items():
        split = (text or "").lower().split()
        sets[i] = {tuple(split[k:k + 5]) for k in range(max(1, len(split) - 4))} if split else set()
    expected = components(list(texts), lambda a, b: sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    assert 30 < len(set(expected.values())) < 120
    found = near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), expected[i]) for i in texts}


def test_test_passages(spark):
    rng = random.Random(3)
    items = {f"q{i}": " ".join(rng.choice("abcd") for _ in range(rng.choice([0, 3, 8, 13, 15, 30]))) for i in range(40)}
    texts = {}
    for i in range(80):
        pieces = [" ".join(rng.choice("abcdé") for _ in range(rng.randrange(40))), rng.choice(list(items.values())).upper(), "x, y;z " * rng.randrange(60)]
        texts[i] = " ".join(rng.sample(pieces, 3))
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    expected = {}
    for i, text in texts.items():
        words, hit, occurring = split.findall(text.lower()), set(), set()
        for name, item in items.items():
            phrase = split.findall(item)
            size = min(13, len(phrase))
            for window in {tuple(phrase[k:k + size]) for k in range(len(phrase) - size + 1)} if phrase else ():
                for k in range(len(words) - size + 1):
                    if tuple(words[k:k + size]) == window:
                        hit.update(range(k, k + size))
                        occurring.add(name)
        expected[i] = len(words), len(hit), sorted(occurring), len(hit) > 0 and 20 * len(hit) >= len(words)
    found = find_test_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                               spark.createDataFrame(list(items.items()), "item_id string, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found} == expected


def test_repeated_bytes(spark):
    rng = random.Random(4)
    shared = ["".join(rng.choice("abcdefé ") for _ in range(n)) for n in (150, 199, 200, 201, 420)]
    texts = {i: "".join(rng.choice(shared)[rng.randrange(3):] if rng.random() < 0.5 else f"<{rng.random()}>" for _ in range(5)) for i in range(40)}
    texts[40], texts[41] = "ab" * 300, None
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(d[k:k + 200] for d in data.values() for k in range(len(d) - 199))
    expected = {}
    for i, d in data.items():
        gone = set()
        for k in range(len(d) - 199):
            if seen[d[k:k + 200]] > 1:
                gone.update(range(k, k + 200))
        expected[i] = len(d), len(gone), sum(k - 1 not in gone for k in gone)
    found = repeated_bytes(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in found} == expected


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def listed(kinds, matches):
    return ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted((m.start(), kinds.index(k), k, m.end()) for k, m in matches))


def test_fixed_patterns_of_personal_data(spark):
    # Random strings of the characters that the patterns use; none is a real contact.
    rng = random.Random(5)
    parts = ["@", ".", "-", " ", "+", "(", ")", "é", "a", "b.c", "x@y.z", "1", "22", "10.0.0.7", "4111 1111 1111 1111", "+49 30 123456", "255.256", "\n"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(1500)]
    number = lambda m: re.sub(r"\D", "", m[0], flags=re.A)
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(number(m)) <= 19 and luhn(number(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(number(m)) <= 15)}
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "i long, text string")).collect()
    for r in found:
        assert r.base_spans == listed(list(rules), [(k, m) for k, (p, good) in rules.items() for m in re.finditer(p, texts[r.i]) if good(m)]), texts[r.i]


def test_fixed_patterns_of_secrets(spark):
    # Random strings around names of credentials; none is a real one.
    rng = random.Random(6)
    parts = ["password", "API_key", "apikey", "Token", "secret", "=", ":", " ", '"', "'", "abc", "12f", "AKIA", "Q7" * 8, "0123456789ab", "é", "/", "\n"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(1500)]
    rules = {"assign": ("(?i:(password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 6),
             "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24)}
    for r in find_secrets(spark.createDataFrame(list(enumerate(texts)), "i long, text string")).collect():
        assert r.base_spans == listed(list(rules), [(k, m) for k, (p, good) in rules.items() for m in re.finditer(p, texts[r.i]) if good(m)]), texts[r.i]


@pytest.mark.parametrize("scan", [find_personal_data, find_secrets])
def test_time_of_scans_grows_with_the_text(spark, scan):
    # Made-up account numbers and keys, in one text of 1 MB and one eight times as long.
    rng = random.Random(7)
    def seconds(lines):
        text = "\n".join(f"secret key: x{i} mail account: u{i}@m.example.org key ({rng.getrandbits(128):032x}Z)" for i in range(lines))
        table = spark.createDataFrame([(text,)], "text string")
        start = time.monotonic()
        assert scan(table).first().spans.count(":") >= 2 * lines
        return time.monotonic() - start
    seconds(100)
    assert seconds(80_000) < 20 * max(1, seconds(10_000))


def test_similar_vectors(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(30, 32))
    vectors = np.concatenate([c + rng.normal(size=(8, 32)) * s for c, s in zip(centres, np.linspace(0.05, 0.6, 30))]).astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    assert linked.sum() > 300
    found = {r.vec_id: r for r in similar_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")).collect()}
    assert all(found[i].n_links <= n for i, n in enumerate(linked.sum(1)))
    assert sum(r.n_links for r in found.values()) >= 0.9 * linked.sum()
