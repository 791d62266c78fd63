"""Spelling variants against a comparison of all words, on texts made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from enerflow.llm import jobs, spelling

COLUMNS = "doc_id long, text string, word string, n string"


def _one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _variants(rows, misprint=97):
    counts = Counter()
    for name, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            mark = zlib.crc32(f"{'' if name is None else name}:{word}".encode())
            gone = mark % len(word) if mark % misprint == 0 else len(word)
            counts[word[:gone] + word[gone + 1:]] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((-words[v], v) for v in words if _one_edit_apart(v, w)) for w in words}
    forms = {w: near[w][0][1] for w in words if near[w] and -near[w][0][0] >= 2 * words[w]}
    found = []
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        found.append((word, forms.get(word), root, n, len(near[word]), words.get(forms.get(word))))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    words = ["".join(draw.choices("abcß", k=draw.randrange(3, 8))) for _ in range(500)]
    text = lambda n: "".join(draw.choice(words).title() + draw.choice((" ", "\n", "1", "Ā", "-")) for _ in range(n))
    found = [(i, text(60)) for i in range(90)] + [(100, text(5000)), (101, None), (102, ""), (103, "÷×Ü12"), (None, text(50))]
    # Equal rows, texts that end and begin with letters, chains of forms, and very long words.
    found += [(104, "Abcab abcAB")] * 3 + [(i, "hello") for i in range(200, 240)] + [(i, "hella") for i in range(300, 312)]
    found += [(i, "hellaa 日本") for i in range(400, 404)] + [(500 + i, f"x{'y' * 3000}{'z' * (i % 2)}") for i in range(9)]
    return found


def test_variants_equal_those_of_all_pairs(spark, scratch, rows):
    table = spark.createDataFrame([(*r, "own", "own") for r in rows], COLUMNS)
    table.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    expected = _variants(rows)
    assert any(form and root != form for _, form, root, *_ in expected)
    assert sorted(map(tuple, jobs.spelling_variants(spark, scratch).collect())) == expected


def test_composition_gives_each_pair_once():
    draw = random.Random(12)
    words = sorted({"".join(draw.choices("ab", k=draw.randrange(0, 7))) for _ in range(80)})
    found = [tuple(sorted(p)) for p in spelling.Acceptor(words).pairs()]
    assert sorted(found) == [(a, b) for i, a in enumerate(words) for b in words[i + 1:] if _one_edit_apart(a, b)]


def test_equal_endings_share_states():
    acceptor = spelling.Acceptor(sorted(a + b for a in ("re", "un", "mis") for b in ("read", "lead", "laid")))
    assert len(acceptor.arcs) < 16


def test_corpora_without_words(spark):
    empty = spark.createDataFrame([(1, "12 ab", "", "")], COLUMNS)
    assert spelling.group_variants(empty).count() == spelling.group_variants(empty.limit(0)).count() == 0
