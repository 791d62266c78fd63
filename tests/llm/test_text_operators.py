"""Text operators against brute-force versions, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from enerflow.llm import (bpe, components, exact_dedup, html_text, language, mixing, personal_data, quality_ranking,
                          quality_rules, set_join)

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
COLUMNS = "doc_id long, text string, lang string, source string, kept string"


def documents(spark, rows):
    """Rows of (doc_id, text, lang, source), with a column whose name the operators also use."""
    return spark.createDataFrame([(*r, "own") for r in rows], COLUMNS)


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeimnorst", k=draw.randrange(2, 9))) for _ in range(400)]
    base = [" ".join(draw.choices(words, k=n)) for n in (80, 120, 60, 200, 3, 2, 1)]
    near = [re.sub(r"^\S+", f"new{i}", base[i % 4]) for i in range(12)]
    rows = [(i, t, "en", f"s{i % 3}") for i, t in enumerate(base + near + [b.replace(" ", "\n ") for b in base[:3]])]
    rows += [(90, None, None, None), (91, "", "en", "s1"), (92, " \n", "en", "s1"), (None, base[0], "en", "s2"),
             (3, base[1], "en", None), (3, base[1], "en", None), (93, " ".join(words * 30), "en", "s0")]
    return documents(spark, rows)


def test_encoding_equals_the_tokenizers_library(spark):
    exact = Tokenizer.from_file(VOCABULARY)
    draw = random.Random(1)
    texts = ["", "aaaaaaaa aaa", "ΑΣ ΣΑΣ.", "It's we'LL 12½", "İx <|endoftext|> y", "a\x85b\xa0c\x1cd", "日本 한국어 😀</w>"]
    texts += ["".join(draw.choices("abcdehinorst's  .,1é\n", k=90)) for _ in range(300)]
    vocabulary = bpe.Vocabulary(open(VOCABULARY, encoding="utf-8").read())
    for text in texts:
        ids = exact.encode(text, add_special_tokens=False).ids
        assert vocabulary.encode(text).tolist() == ids
        assert vocabulary.decode(np.array(ids, int)) == exact.decode(ids, skip_special_tokens=False)
    found = bpe.encode_documents(documents(spark, [(1, None, None, None), (1, "the cat", None, None)]), VOCABULARY, decode=True)
    assert [len(r.ids) for r in found.collect()] == [0, 2]


def test_duplicates_keep_the_longest_then_the_first(docs):
    rows = docs.collect()
    norm = lambda r: re.sub(r"[\x20\x09-\x0D]", "", r.text or "")
    found = exact_dedup.mark_duplicates(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        group = [x for x in rows if norm(x) == norm(r)]
        best = min(group, key=lambda x: (-len(x.text or ""), x.doc_id is None, x.doc_id or 0))
        assert (r.keep_id, r.group_size) == (best.doc_id, len(group))
    assert sum(r.kept for r in found) == len({norm(r) for r in rows})


def test_similar_documents_are_linked_as_by_all_pairs(docs):
    rows = docs.collect()
    sets = []
    for r in rows:
        words = (r.text or "").encode().lower().split()
        sets.append(set(zip(words, words[1:], words[2:])) if len(words) > 2 else {tuple(words)} if words else set())
    part = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                part = [part[b] if p == part[a] else p for p in part]
    ids = lambda i: [r.doc_id for r, p in zip(rows, part) if p == part[i] and r.doc_id is not None]
    expected = sorted((str(r.doc_id), len(sets[i]), min(ids(i))) for i, r in enumerate(rows))
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in set_join.link_similar(docs).collect()) == expected


def test_near_copies_share_four_fifths_of_their_word_runs(spark):
    text = lambda new: " ".join([f"word{i}" for i in range(100 - new)] + [f"new{i}" for i in range(new)])
    # Of the runs of five words, 88 of 104 are shared with the first text, then 80 of 112.
    rows = documents(spark, [(1, text(0), "en", "a"), (2, text(8), "en", "a"), (3, text(16).replace("new", "other"), "en", "a")])
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, rows, "").collect()} == {1, 3}


def test_different_texts_with_null_or_equal_ids_all_stay(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(30))
    rows = [(None, text("a")), (None, text("b")), (None, text("b") + " "), (7, text("c")), (7, text("d"))]
    found = corpus_pipeline.drop_near_copies(spark, documents(spark, [(*r, "en", "s") for r in rows]), "").collect()
    assert sorted(r.text.split()[0] for r in found) == ["a0", "b0", "c0", "d0"]


def test_parts_of_many_near_copies(spark):
    draw = np.random.default_rng(2)
    base = np.unique(draw.integers(0, 2**64, 150, dtype=np.uint64))
    sets = [np.unique(np.append(np.delete(base, draw.integers(0, len(base), k)), draw.integers(0, 2**64, k, dtype=np.uint64)))
            for k in draw.integers(0, 12, 60)]
    part = list(range(60))
    for a in range(60):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 100 * both >= 90 * (len(sets[a]) + len(sets[b]) - both):
                assert set(set_join.part_keys(sets[a])[0]) & set(set_join.part_keys(sets[b])[0])
                part = [part[b] if p == part[a] else p for p in part]
    found = set_join.similar_parts(sets).tolist()
    assert len(set(zip(found, part))) == len(set(part)) == len(set(found))


@pytest.mark.parametrize("percent", [50, 55, 67, 80, 95])
def test_links_at_any_similarity_equal_those_of_all_pairs(spark, percent):
    draw = random.Random(percent)
    base = [draw.randrange(10**6) for _ in range(60)]
    sets = [{1}, {1, 2}, {3, 4, 5}, {3, 4, 5, 6}]
    for _ in range(70):
        kept = [x for x in base if draw.random() < draw.choice((0.6, 0.8, 0.95))]
        sets.append({*kept, *(draw.randrange(10**6) for _ in range(draw.randrange(0, 25)))})
    part = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                part = [part[b] if p == part[a] else p for p in part]
    rows = documents(spark, [(i, " ".join(map(str, s)), None, None) for i, s in enumerate(sets)])
    found = {r.doc_id: r.component_id for r in set_join.link_similar(rows, words=1, percent=percent).collect()}
    assert found == {i: part.index(p) for i, p in enumerate(part)}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 51), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in components.connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(1, 21)}, 51: 50}


def test_mix_reaches_its_targets(docs):
    mixed = mixing.mix_sources(docs, F.col("doc_id")).collect()
    assert len(mixed) == docs.count() and all(0 <= r.copies <= 2 for r in mixed)
    assert sorted(map(str, mixed)) == sorted(map(str, mixing.mix_sources(docs, F.col("doc_id")).collect()))
    largest = max(r["size"] for r in mixed)
    for target in {r.target for r in mixed}:
        assert abs(sum(r.copies * r["size"] for r in mixed if r.target == target) - target * len({
            r.source_size for r in mixed if r.target == target})) <= 2 * largest


def test_measures_of_repeated_words_and_lines(spark):
    text = "a b c x\n a b c\nq | #\nq | #\n\n" + "z " * 3
    row = quality_rules.apply_rules(documents(spark, [(1, text, None, None), (2, None, None, None)])).orderBy("doc_id").collect()
    assert (row[0].n_words, row[0].n_symbols, row[0].n_dup_lines, row[0].n_repeat_words, row[0].kept) == (16, 4, 1, 12, False)
    assert (row[1].n_words, row[1].word_chars, row[1].base_failed) == (0, 0, True)


def test_lines_of_many_documents_deplete_them(spark):
    line = " ".join(f"word{i}" for i in range(60))
    rows = [(i, f"{line}\nown{i}", "en", "host") for i in range(6)] + [(9, line.replace("word", "other"), "en", "host")]
    found = {r.doc_id for r in quality_rules.apply_rules(documents(spark, rows)).collect() if r.kept}
    assert 9 in found and len(found) == 2


def test_one_of_many_near_copies_stays(spark):
    copy = " ".join(f"word{i}" for i in range(60))
    own = lambda i: " ".join(f"own{i}x{k}" for k in range(60))
    rows = [(i, f"{copy}\nlast {i}" if i < 21 else own(i), "en", "host") for i in range(100)] + [(200 + i, own(i), "en", "small") for i in range(3)]
    found = [r.doc_id for r in quality_rules.apply_rules(documents(spark, rows)).collect() if r.kept]
    assert len([i for i in found if i < 21]) == 1 and len(found) == 1 + 79 + 3


def test_boilerplate_does_not_depend_on_the_size_of_a_host(spark):
    line = " ".join(f"word{i}" for i in range(60))
    own = lambda i: " ".join(f"own{i}x{k}" for k in range(60))
    rows = [(i, f"{line}\nown{i}" if i % 2 else own(i), "en", f"host{n}") for n in (40, 400) for i in range(n)]
    found = quality_rules.apply_rules(documents(spark, rows)).collect()
    # Of the texts with the common line, one of each host keeps it.
    assert len(found) == 440 and all(r.kept for r in found if r.doc_id % 2 == 0)
    assert sorted(r.source for r in found if r.kept and r.doc_id % 2) == ["host40", "host400"]


def test_every_occurrence_of_a_common_line_is_removed(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    text = lambda i: "\n".join([words("menu", 10)] * 4 + [words("footer", 35), words(f"own{i}x", 25)])
    rows = [(i, text(i % 12), "en", "host" if i < 13 else None) for i in range(26)]
    found = quality_rules.apply_rules(documents(spark, rows)).collect()
    first = [r.text for r in found if r.kept]
    assert len(found) == 26 and {(r.n_words, r.removed_words, r.base_failed) for r in found if r.text not in first} == {(100, 75, False)}
    assert len(set(first)) == 1 and all(r.removed_words == 0 for r in found if r.kept)


def test_rules_judge_what_is_left_without_common_lines(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    # Of 100 words, 40 and 60 are left; of the last text's 120 words, 60 that say the same over and over.
    own = lambda i: [words(f"own{i}x", 40), words(f"own{i}x", 60), f"{'on and on ' * 20}{i}"][i % 3]
    menu = lambda i: words("menu", 60 if i % 3 != 1 else 40)
    rows = [(i, f"{menu(i)}\n{own(i)}\n{i}", "en", f"host{i % 3}") for i in range(30)] + [(99, None, "en", "host0")]
    found = quality_rules.apply_rules(documents(spark, rows)).collect()
    assert len(found) == 31 and not any(r.base_failed for r in found if r.text)
    whole = [r for r in found if r.text and r.removed_words == 0]
    assert sorted(r.source for r in whole) == ["host0", "host1", "host2"] and all(r.kept and r.clean_text == r.text for r in whole)
    for r in found:
        if r.text and r not in whole:
            assert r.clean_text == f"{own(r.doc_id)}\n{r.doc_id}" and r.kept == (r.source == "host1")


def test_personal_data_by_rule(spark):
    text = "a.b@x.example.com 10.0.0.256 10.0.0.1 +1 (017) 555-7713 é4111 1111 1111 1111 4111111111111112"
    found = personal_data.find_personal_data(documents(spark, [(1, text, None, None), (2, None, None, None)])).orderBy("doc_id").collect()
    shown = {k: [text[s.start:s.end] for s in found[0][k]] for k in personal_data.KINDS}
    assert shown["email"] == ["a.b@x.example.com"] and shown["ip"] == ["10.0.0.1"] and shown["phone"] == ["+1 (017) 555-7713 "[:-1]]
    assert not any(found[1][k] for k in personal_data.KINDS)


def test_loosely_written_addresses_are_added(spark):
    # Invented addresses and numbers.
    rows = [(i, f"Mail {'ab' * (i % 5 + 1)}{i if i % 2 else ''}@{'mail.' * (i % 3)}example.com, order {i * 7919} of 2024-01-{i % 28 + 1:02}", "en", "s")
            for i in range(90)]
    addresses = ["jane (at) example (dot) com", "JANE (AT) example (DOT) com", "joe[at]mail.example.com"]
    others = ["met (at) hotel.lobby", "section [at] page.two", "f(at) x.y"]
    texts = {100 + i: f"Write to {text} or call 12 34" for i, text in enumerate(addresses + others)}
    found = personal_data.find_personal_data(documents(spark, [*rows, *((i, text, "en", "s") for i, text in texts.items())]))
    added = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.added] for r in found.filter("size(added) > 0").collect()}
    assert added == {100 + i: [text] for i, text in enumerate(addresses)}


def test_spans_of_a_text_with_very_many_numbers(spark):
    # Invented numbers; addresses of machines lie between them.
    text = " x ".join(f"é{i}" if i % 5 else f"10.0.{i % 256}.7" for i in range(40_000))
    row = personal_data.find_personal_data(documents(spark, [(1, text, None, None)])).first()
    assert [(s.start, s.end) for s in row.ip] == [m.span() for m in re.finditer(r"10\.0\.[0-9]+\.7", text)]


def test_language_and_quality_on_held_out_texts(spark):
    draw = random.Random(5)
    text = lambda letters: " ".join("".join(draw.choices(letters, k=5)) for _ in range(60))
    rows = [(i, text("aeiour" if i % 2 else "kzxwyq"), "ab"[i % 2], None) for i in range(120)]
    model = language.train([r[1] for r in rows[:80]], [r[2] for r in rows[:80]])
    found = language.identify(documents(spark, rows[80:] + [(500, "12 !", None, None), (501, None, None, None)]), model).collect()
    assert all(r.lang_pred == (r.lang or "und") for r in found)
    ranking = quality_ranking.train([r[1] if r[0] % 3 else r[1].upper() for r in rows], [int(r[0] % 3 > 0) for r in rows])
    new = [(i, text("aeiour") if i % 2 else text("AEIOUR"), None, None) for i in range(20)]
    assert all(r.predicted == r.doc_id % 2 for r in quality_ranking.rank(documents(spark, new), ranking).collect())


def test_quality_is_learned_from_all_labelled_documents(spark):
    draw = random.Random(7)
    word = lambda: "".join(draw.choices("abcdefgh", k=draw.randrange(2, 12)))
    rows = [(i, " ".join(word() for _ in range(draw.randrange(5, 40))), None, None) for i in range(12_000)]
    # Longer texts are good more often; the kinds overlap.
    labels = [(i, int(len(text) + draw.gauss(0, 60) > 130)) for i, text, *_ in rows]
    docs = documents(spark, rows)
    model = quality_ranking.train_on(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    # As many are predicted good as are labelled good, which a part of the labels would not tell so closely.
    assert abs(quality_ranking.rank(docs, model).filter("predicted = 1").count() - sum(good for _, good in labels)) <= 3


def test_every_good_document_is_compared_with_every_bad_one(spark):
    draw = np.random.default_rng(2)
    values, good = draw.random((60, 3)), draw.random(60) < 0.3
    model = quality_ranking.RankingModel(np.zeros((3, 1)), np.ones((3, 1)), np.array([2.0, -1.0, 0.5]), 0.0, 1.0)
    squares = np.stack([values[good == kind].T @ values[good == kind] / (good == kind).sum() for kind in (False, True)])
    rows = spark.createDataFrame([(bool(g), v.tolist()) for g, v in zip(good, values)], "good boolean, values array<double>")
    loss, gradient, _ = quality_ranking._compare(model, rows, squares, np.array([(~good).sum(), good.sum()]))
    pairs = (values[good][:, None] - values[~good]).reshape(-1, 3)
    ahead, ridge = pairs @ model.weights, quality_ranking.RIDGE
    assert np.isclose(loss, np.log1p(np.exp(-ahead)).mean() + ridge / 2 * model.weights @ model.weights, atol=1e-4)
    assert np.allclose(gradient, -(pairs / (1 + np.exp(ahead))[:, None]).mean(0) + ridge * model.weights, atol=1e-4)


def test_texts_of_an_unknown_language_are_rejected():
    draw = random.Random(9)
    words = {name: ["".join(draw.choices(letters, k=draw.randrange(3, 8))) for _ in range(150)]
             for name, letters in {"a": "aeioustr", "b": "aeiklmno", "c": "aeuvwxyz", "d": "aeobcdfg"}.items()}
    texts = lambda name, n: [" ".join(draw.choices(words[name], k=40)) for _ in range(n)]
    model = language.train(sum((texts(name, 100) for name in "abc"), []), [name for name in "abc" for _ in range(100)])
    accepted = lambda name: sum(model.judge(text)[1] for text in texts(name, 200))
    assert all(accepted(name) >= 199 for name in "abc") and accepted("d") < 20


def test_page_layout():
    page = ("<head><title>t</title><style>p{}</style></head><p>one <b>two</b><p hidden>no<p>three<br>four<ol><li>a<li>b</ol>"
            "<table><tr><td>x<td>long<tr><td>yyy<td>z</table><div style='display: none'>no</div>end")
    assert html_text.render(page) == "one two\n\nthree\nfour\n\n1. a\n2. b\n\nx    long\nyyy  z\n\nend"
    assert html_text.render(None) == html_text.render("<script>x</script>") == ""


@pytest.mark.parametrize("markup", ["<head><title>no</title>\nHello <a>world</a><br>", "<head><meta><a>Hello</a> world<script>no</script>",
                                    "<p>Hello <svg class='no'/>world</p>", "<svg><svg/>no</svg>Hello <math/>world"])
def test_text_after_an_open_head_or_an_empty_drawing_stays(markup):
    assert html_text.render(markup) == "Hello world"


@pytest.mark.parametrize("markup", ["<![odd[ a]>", "<pre>" + "<b>" * 3000, "<table><tr><td>" * 1500, "<ul><li>" * 1500, "<i>" * 3000 + "<p hidden>no</p>"])
def test_broken_and_deep_markup_keeps_its_text(markup):
    assert html_text.render(markup + "word").split()[-1] == "word" and "no" not in html_text.render(markup)


def test_long_cells_do_not_pad_their_column():
    long = "x" * 5000
    assert html_text.render(f"<table><tr><td>{long}<td>b<tr><td>a<td>b</table>") == f"{long}  b\na  b"


def test_pipeline_stages_keep_columns_and_stand_empty_tables(spark, docs):
    for rows in (docs, docs.limit(0)):
        at = rows
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, at, "")
            assert name == "tokens" or out.columns == docs.columns
            out.count()
        near = corpus_pipeline.drop_near_copies(spark, rows, "")
        assert near.count() <= rows.count()
