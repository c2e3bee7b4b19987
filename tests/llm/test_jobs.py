"""Every job on small made-up tables: odd rows, empty tables, and results of plain versions."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm import (decontaminate, language, licenses, near_duplicates, packing, quality, quotations, token_files,
                           url_filter, vector_search)
from clickflow.llm.components import connected_components
from clickflow.llm.tokens import tokenizer_path
from clickflow.session import work_dir
from tests.llm.test_text_parts import plain_words

DOCS = "doc_id long, text string, lang string, source string, score double, words string, id int"
RNG = random.Random(11)
VOCABULARY = ["".join(RNG.choice("abcdefgh") for _ in range(6)) for _ in range(500)]


def prose(words, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY) for _ in range(words))


BASE = prose(200, 1)
NEAR = BASE.replace(BASE.split()[50], "changed").replace(BASE.split()[120], "altered")
# Made up for these tests: copies, missing values, repeated rows and a very long text.
ROWS = [(1, BASE), (2, NEAR), (3, BASE.upper() + "!"), (4, prose(200, 2)), (4, prose(200, 2)), (5, None), (6, ""), (None, "alone"),
        (7, prose(30_000, 3)), (8, "..."), (9, BASE + " " + prose(200, 4)), (4, "other text of a repeated id"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", None, 0.5, "x", 3) for i, t in ROWS], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def ids_of(data):
    return np.frombuffer(data, "<u4").tolist()


@pytest.fixture(scope="module")
def encoded():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_path())
    return [whole.encode(t or "", add_special_tokens=False).ids for _, t in ROWS]


def test_packing_cuts_and_places_every_token_once(docs, empty, encoded):
    pieces = packing.pack_documents(docs, tokenizer_path(), window=64).collect()
    texts, sequences = {}, {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        texts.setdefault(p.doc_id, []).append((p.start, ids_of(p.ids)))
        assert len(ids_of(p.ids)) == p.length
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert sum(texts[7], ()) and sum((x for _, x in sorted(texts[7])), []) == encoded[8] + [1]
    assert sum(p.length for p in pieces) == sum(len(e) + 1 for e in encoded)
    assert packing.pack_documents(empty, tokenizer_path()).count() == 0


def test_token_files_round_trip(spark, docs, empty, encoded):
    folder = work_dir(spark, "test-token-files")
    token_files.write_token_files(docs, folder, tokenizer_path(), chunk_ids=300)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    keys = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert keys == sorted(keys) and len(rows) == len(ROWS)
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
    expected = sorted((-1 if i is None else i, zlib.crc32(np.array(e + [0], "<u4").tobytes())) for (i, _), e in zip(ROWS, encoded))
    assert sorted((k, zlib.crc32(r.ids)) for k, r in zip(keys, rows)) == expected
    token_files.write_token_files(empty, folder + "-empty", tokenizer_path())
    assert token_files.read_token_files(spark, folder + "-empty").count() == 0


def test_near_duplicates(docs, empty):
    classes = [tuple(r) for r in near_duplicates.near_duplicate_classes(docs).collect()]
    assert len(classes) == len(ROWS)
    assert {i for i, c in classes if c == 1} == {1, 2, 3}
    assert {(7, 7), (9, 9), (8, 8)} <= set(classes) and classes.count((4, 4)) == 3
    kept = near_duplicates.keep_one_of_each_class(docs)
    assert kept.columns == docs.columns
    texts = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(texts) == len(set(texts)) and {i for i, _ in texts} == {None, 1, 4, 7, 8, 9}
    assert near_duplicates.near_duplicate_classes(empty).count() == 0
    assert near_duplicates.keep_one_of_each_class(empty).count() == 0


def test_copies_with_edits_share_a_class_and_quoting_texts_do_not(spark):
    shared, rows = prose(60, 77), []
    for family in range(12):
        words = prose(150, 100 + family).split()
        for copy in range(6):
            own = list(words)
            for _ in range(3):
                own[random.Random(family * 10 + copy).randrange(150)] = f"edit{copy}"
            rows.append((family * 10 + copy, " ".join(own)))
    rows += [(1000 + i, shared + " " + prose(80, 500 + i)) for i in range(40)]
    got = dict(near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == {i: i if i >= 1000 else i // 10 * 10 for i, _ in rows}


def test_texts_that_share_one_long_block_are_not_near(spark):
    block = prose(240, 900)
    rows = [(i, block + " " + prose(60, 901 + i)) for i in range(4)]
    got = dict(near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == {i: i for i in range(4)}


def test_near_texts_made_mostly_of_a_common_passage_are_linked(spark):
    common, rows = prose(228, 2000), []
    for pair in range(400):
        own = prose(72, 2001 + pair).split()
        rows += [(2 * pair, " ".join([common, *own])), (2 * pair + 1, " ".join([common, *own[:44], *prose(28, 9000 + pair).split()]))]
    got = dict(near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == {i: i // 2 * 2 for i, _ in rows}


def test_near_copies_of_different_classes_meet_about_once(spark):
    base = np.arange(1000, 1200, dtype="<u2")
    copies = []
    for i in range(20):  # each with a word of its own
        words = base.copy()
        words[10 * i] = i
        copies.append((i, i % 2, bytearray(words.tobytes())))
    texts = spark.createDataFrame(copies, "node long, class long, words binary")
    pairs = [tuple(sorted(r)) for r in near_duplicates._pairs_by_rare_runs(texts, 0.8).collect()]
    assert set(pairs) == {(a, b) for a in range(20) for b in range(a + 1, 20) if (b - a) % 2}
    assert len(pairs) < 5 * len(set(pairs))


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_benchmark_items(spark, docs, empty):
    items = spark.createDataFrame([(1, " ".join(BASE.split()[20:35])), (2, "short item"), (3, "..."), (4, None), (None, "alone")],
                                  "item_id long, text string")
    text = "É Then a SHORT, item! and " + " ".join(BASE.split()[18:33]) + " end"
    more = docs.union(spark.createDataFrame([(50, text, None, None, None, None, None)], DOCS))
    found = {r.doc_id: r for r in decontaminate.find_benchmark_items(more, items).collect()}
    assert (found[1].n_words, found[1].n_hit, found[1].items) == (200, 15, ["1"])
    assert found[50].items == ["1", "2"] and found[50].n_hit == 2 + 13
    assert [text[s.start:s.end] for s in found[50].spans][0] == "SHORT, item"
    assert found[5].n_words == found[5].n_hit == found[None].n_hit == 0
    # An item without an id is found, though it can't be listed.
    alone = decontaminate.find_benchmark_items(docs.filter("text = 'alone'"), items).first()
    assert (alone.n_words, alone.n_hit, alone.items) == (1, 1, [])
    kept = decontaminate.drop_contaminated_documents(more, items)
    assert {r.doc_id for r in kept.collect()} == {4, 5, 6, 7, 8, None} and kept.columns == docs.columns
    assert decontaminate.find_benchmark_items(empty, items).count() == 0
    assert decontaminate.find_benchmark_items(docs, items.limit(0)).filter("n_hit > 0").count() == 0


def test_license_places(spark, docs, empty):
    text = "MIT License. x mit license y Licensed under the really Apache License, Version 2.0. admit license"
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(60, text), (61, "license mit"), (62, "mit")], "doc_id long, text string"))
    found = licenses.find_licenses(rows).collect()
    assert len(found) == len(ROWS) + 3
    by_id = {r.doc_id: r for r in found}
    assert [(p.start, p.label) for p in by_id[60].places if p.exact] == [(0, "mit"), (3, "mit"), (10, "apache")]
    assert {p.label for p in by_id[60].places if not p.exact} == {"apache"}
    assert by_id[61].places == by_id[62].places == by_id[5].places == [] and by_id[62].n_words == 1
    assert all(r.n_words == len(plain_words(t)) for r in found for i, t in ROWS if i == r.doc_id and i in (1, 7, 8, 9))
    assert licenses.find_licenses(empty).count() == 0


def test_quality_learns_the_form_of_texts(spark, docs, empty):
    rows = [(i, prose(60, i) if i % 2 else " | ".join(prose(60, i).upper().split())) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, quality int")
    model = quality.train_quality_model(texts, labels)
    scored = quality.score_quality(texts, model).filter(quality.is_held_out(F.col("doc_id"))).collect()
    assert len(scored) > 50 and np.mean([(r.score > 0.5) == r.doc_id % 2 for r in scored]) > 0.97
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, model).collect())
    assert quality.keep_good_documents(docs, model, 0.0).count() == len(ROWS)
    assert quality.score_quality(empty, quality.train_quality_model(texts, labels.limit(0))).count() == 0


def test_factor_scores_equal_the_sum_over_pairs():
    of = quality.features([b"one two THREE 4", b"", b"a a a"])
    rng = np.random.default_rng(0)
    size = (1 << quality.WORD_BITS) + len(quality.STATISTICS) * quality.BINS
    model = quality.FactorisationMachine(0.1, rng.normal(size=size) * 0.1, rng.normal(size=(size, 3)) * 0.1)
    for d, score in enumerate(model.score(of)):
        words = of.words[of.bounds[d]:of.bounds[d + 1]]
        used = [(w, 1 / len(words)) for w in words] + [(f, 1.0) for f in of.form[d]]
        total = 0.1 + sum(model.weights[f] * x for f, x in used)
        total += sum(model.factors[f] @ model.factors[g] * x * y for i, (f, x) in enumerate(used) for g, y in used[:i])
        assert abs(score - 1 / (1 + np.exp(-total))) < 1e-9


def test_languages_from_all_evidence(spark, docs, empty):
    words = {"de": "der die und nicht ist ein zu", "en": "the and of to is in that", "fr": "le la et les des une est"}
    pages = []
    for i in range(90):
        lang = ("de", "en", "fr")[i % 3]
        text = " ".join(random.Random(i).choices(words[lang].split(), k=40))
        pages.append((i, f"https://{lang}.example.org/{i}", f'<html lang="{lang}-XX"><script>var the;</script><p>{text}</p></html>'))
    # Made up: no text but a telling host, a wrong declaration, nothing at all.
    pages += [(100, "https://fr.example.org/x", ""), (101, "https://en.example.org/y", f'<html lang="de">{words["en"] * 9}</html>'), (102, None, None)]
    got = {r.page_id: r for r in language.page_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), ("de", "en", "fr")).collect()}
    assert all(got[i].language == ("de", "en", "fr")[i % 3] for i in range(90))
    assert (got[100].language, got[101].language) == ("fr", "en") and 0 < got[102].probability <= 1
    assert language.keep_known_languages(docs).columns == docs.columns
    assert language.keep_known_languages(empty).count() == 0


def test_every_declared_language_is_kept(spark):
    # Made-up words of five languages, one of them rare, and texts of random letters.
    rng = random.Random(6)
    letters = {"de": "aeinrs", "en": "ethoa", "fr": "uleqv", "it": "zogci", "pt": "mdpxb"}
    text = lambda own: " ".join("".join(rng.choices(own, k=6)) for _ in range(60))
    rows = [(i, text(letters[tag]), tag) for i, tag in enumerate(["de", "en", "fr", "pt"] * 40 + ["it"] * 12)]
    rows += [(1000, "".join(rng.choices("0123456789", k=300)), None), (1001, text(letters["it"]), None), (1002, text(letters["it"]), "de")]
    docs = spark.createDataFrame([(*r, "s", 1, 2) for r in rows], "doc_id long, text string, lang string, source string, _id int, _text int")
    kept = language.keep_known_languages(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {r[0] for r in rows if r[0] != 1000}
    assert near_duplicates.keep_one_of_each_class(docs.withColumnRenamed("source", "_rows")).count() == len(rows)


def test_largest_inner_products(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(-20, 20, (700, 6))
    x[100:250] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(None, [1] * 6), (900, None), (901, [])]
    got = vector_search.largest_inner_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 70 == 0)
    expected = set()
    for q in range(0, 700, 70):
        scores = x @ x[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        expected |= {(q, r, int(i), int(scores[i])) for r, i in enumerate(best, 1)}
    assert {tuple(r) for r in got.collect()} == expected
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert vector_search.largest_inner_products(none, F.col("vec_id") > 0).count() == 0


def test_url_verdicts(spark):
    link = '<a href="https://{}/a">x</a>'
    pages = [(1, "http://X.example.net/en/1?q", link.format("friend.com")), (2, "https://bad.net/a", None), (3, "http://fan.com#x", link.format("bad.net")),
             (4, "http://friend.com/a", ""), (5, None, None), (6, "no address", "x"), (7, "http://a.org/fr/", None), (8, "http://notexample.net/en/", None),
             (8, "http://notexample.net/en/", None)]
    rows = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert len(rows) == len(pages)
    assert got[1] == ("x.example.net", "/en/1", "example.net/en/", "allow")
    assert got[2] == ("bad.net", "/a", "net/", "block") and got[8][2] == "net/"
    assert got[3] == ("fan.com", "", None, "block") and got[4][3] == "allow"
    assert got[5] == got[6] == ("", "", None, "allow") and got[7][2] == "org/fr/"


def test_trust_reaches_hosts_far_from_a_seed(spark):
    # Made-up chains of links: away from a trusted host, and towards a blocked one.
    links = [(f"t{i}", f"t{i + 1}") for i in range(20)] + [(f"b{i + 1}", f"b{i}") for i in range(20)]
    seeds = spark.createDataFrame([("trust", "t0", 1.0), ("distrust", "b0", 1.0)], "kind string, host string, weight double")
    found = {r.host: r for r in url_filter.spread_trust(seeds, spark.createDataFrame(links, "source string, target string")).collect()}
    for i in (0, 5, 20):
        assert found[f"t{i}"].trust == pytest.approx(0.15 * 0.85 ** i) and found[f"t{i}"].distrust == 0
        assert found[f"b{i}"].distrust == pytest.approx(0.15 * 0.85 ** i) and found[f"b{i}"].trust == 0


def test_quoted_replies(spark):
    # Made-up messages: two threads that begin alike, a nested quotation, a cut one, and missing values.
    messages = [(1, "ann", "Hello all"), (2, "bob", "> Hello  ALL\nhi Ann"), (3, "cat", "Another start"), (4, "dan", "> Another start\nhi Ann"),
                (5, "ann", ">> Another start\n> hi Ann\nthanks"), (6, "eve", "> never said\nwhat?"), (7, None, None), (None, "x", "lost")]
    rows = quotations.link_quotations(spark.createDataFrame(messages, "message_id long, author string, text string")).collect()
    got = {r.message_id: (r.conversation_id, r.level, r.parent, r.text) for r in rows}
    assert got == {1: (1, 0, None, "Hello all"), 2: (1, 1, 1, "hi Ann"), 3: (3, 0, None, "Another start"), 4: (3, 1, 3, "hi Ann"),
                   5: (3, 2, 4, "thanks"), 6: (6, 0, None, "what?"), 7: (7, 0, None, "")}


def test_replies_to_repeated_texts_go_to_the_latest(spark):
    # Made-up messages: conversations that open with the same words, each with one reply.
    messages = [(i, "ann", "Good morning" if i % 2 == 0 else f"> Good morning\nanswer {i}") for i in range(60)]
    rows = quotations.link_quotations(spark.createDataFrame(messages, "message_id long, author string, text string")).collect()
    assert {r.message_id: r.parent for r in rows} == {i: i - 1 if i % 2 else None for i in range(60)}


def test_partial_quotations_are_linked(spark):
    # Made-up messages: answers between quoted paragraphs, one paragraph quoted, and a nested quotation removed.
    messages = [(1, "ann", "First point\nin two lines\n\nSecond point\n\nThird point"), (2, "bob", "> First point in\n> two lines\nyes\n\n> Third point\nno"),
                (3, "cat", "> Second point\nmaybe"), (4, "ann", "> yes\n>\n> no\nwhy?"), (5, "dan", "> maybe\nsure"), (6, "eve", "> > Third point\n> no\nright")]
    rows = quotations.link_quotations(spark.createDataFrame(messages, "message_id long, author string, text string")).collect()
    assert {r.message_id: (r.conversation_id, r.parent) for r in rows} == {1: (1, None), 2: (1, 1), 3: (1, 1), 4: (1, 2), 5: (1, 3), 6: (1, 2)}
