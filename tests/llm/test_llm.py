"""Every operator against brute force, a round trip or held-out labels, and on odd rows.

All texts, labels and pages are made up for the tests.
"""

from __future__ import annotations

import cProfile
import math
import os
import pstats
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coinfold.llm import bpe, html, neighbours, packing, quality, rules, scoring, simhash, substrings, toxicity
from coinfold.llm.components import connected_components

DOC = "doc_id long, text string, lang int"
ODD = [(1, None, 1), (2, "", 1), (3, " \n\t", None), (4, "same words here and there", 1), (4, "same words here and there", 1),
       (None, "no id", 2), (5, "é🙂 " * 3000, 1), (6, "x" * 20_000, 1), (7, "same words here and there", 3)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOC)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOC)


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_equal_the_tokenizers_library(name):
    pick = random.Random(1)
    halves = "b" * 4093, "a" * 4093
    texts = ["x " + "".join(halves) + " y", "x " + "".join(halves[::-1]) + " y",
             "", " ", "a<|endoftext|> b", "I'll  don't \n x", "ΑΣ Σ", *["".join(pick.choice("ab c'sS\n.,!0é字🙂\x1c\xa0<|>")
             for _ in range(pick.randint(0, 80))) for _ in range(400)]]
    ids, counts = bpe.Vocabulary(vocabulary_file(name)).encode(texts)
    expected = Tokenizer.from_file(vocabulary_file(name)).encode_batch(texts, add_special_tokens=False)
    assert [p.tolist() for p in np.split(ids, np.cumsum(counts)[:-1])] == [e.ids for e in expected]


def test_decoding_returns_the_text(odd):
    path = vocabulary_file("byte_bpe_50k.json")
    rows = odd.select("text", bpe.decode(bpe.encode(F.col("text"), path), path).alias("back")).collect()
    assert all(r.back == (r.text or "") for r in rows)


def test_near_duplicates_link_all_prints_within_the_distance(spark):
    pick = random.Random(2)
    base = [pick.getrandbits(64) for _ in range(30)]
    drawn = {b ^ sum(1 << k for k in pick.sample(range(64), pick.randint(0, 5))) for b in base for _ in range(6)}
    # Two pairs that differ in the sign bit and one or three others.
    drawn |= {5, 5 ^ (1 << 63 | 1 << 9), 3 << 40, 3 << 40 ^ (1 << 63 | 7)}
    prints = sorted(p - 2**64 if p >= 2**63 else p for p in drawn)
    links = simhash.links(spark.createDataFrame([(p,) for p in prints], "fp long"), 4)
    root = {r.node: r.root for r in connected_components(links).collect()}
    group = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if ((a ^ b) % 2**64).bit_count() <= 4)
    assert {p: root.get(p, p) for p in prints} == group


def test_near_duplicates_of_odd_rows(odd, empty):
    found = {r.doc_id: r for r in simhash.near_duplicates(odd, 4, 4).collect()}
    assert found[1].fingerprint == found[2].fingerprint == found[3].fingerprint == 0
    assert found[7].component_id == 4 and found[3].component_id == 1
    assert simhash.near_duplicates(empty, 4, 4).count() == 0


def brute_repeats(texts: dict[int, str], length: int) -> dict[int, tuple[bytes, int]]:
    seen, out = set(), {}
    for key in sorted(texts):
        data = texts[key].encode()
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if (own := data[p:p + length]) in seen:
                gone[p:p + length] = b"\1" * length
            seen.add(own)
        out[key] = bytes(b for b, g in zip(data, gone) if not g), sum(gone)
    return out


def test_repeats_are_removed_as_by_brute_force(spark, odd, empty):
    pick = random.Random(3)
    base = ["".join(pick.choice("abcd é") for _ in range(300)) for _ in range(4)]
    texts = {k: pick.choice(base)[pick.randint(0, 200):] + pick.choice(["", "ab" * 90, "x" * 130, pick.choice(base)])
             for k in range(80)}
    found = substrings.remove_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed) for r in found} == brute_repeats(texts, 100)
    assert substrings.remove_repeats(odd).count() == len(ODD)
    assert substrings.remove_repeats(empty).count() == 0


def test_texts_with_nearly_equal_identifiers_are_kept(spark):
    # The identifiers of these two texts differ in their lower 32 bits only.
    texts = [f"{k:034d}the quick brown fox jumps over the lazy dog and runs home at night."[:100] for k in (39970, 57706)]
    found = substrings.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.n_removed for r in found.collect()] == [0, 0]


def test_a_common_string_does_not_fill_one_bucket():
    pick = random.Random(7)
    # Most strings around this one have it as their leading q-gram.
    common = min((bytes(pick.choices(range(97, 123), k=32)) for _ in range(2000)),
                 key=lambda s: substrings.gram_ids(np.frombuffer(s, np.uint8))[0])
    texts = [bytes(pick.choices(range(97, 123), k=80)) + common + bytes(pick.choices(range(97, 123), k=80)) for _ in range(50)]
    buckets = np.concatenate([substrings.runs(np.frombuffer(t, np.uint8), 100)[0] for t in texts])
    assert np.unique(buckets, return_counts=True)[1].max() == 1


def test_a_passage_with_many_surroundings_is_removed(spark):
    pick = random.Random(5)
    common, *ends = ["".join(pick.choices("abcdefgh", k=k)) for k in (110, *[60] * 500)]
    texts = {k: ends[2 * k] + common + ends[2 * k + 1] for k in range(250)}
    texts |= {k: texts[k - 250][20:] for k in range(250, 260)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: (bytes(r.kept), r.n_removed) for r in substrings.remove_repeats(docs).collect()}
    assert found == brute_repeats(texts, 100)


def test_removing_repeats_takes_little_disk(spark):
    pick = random.Random(11)
    # Made-up texts, each with a passage of the one before.
    texts = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz ", k=4000)) for _ in range(500)]
    texts = [t + texts[k - 1][1000:1300] for k, t in enumerate(texts)]
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def sizes():
        files = blocks.getAllFiles()
        return {files.apply(k).getPath(): files.apply(k).length() for k in range(files.size())}

    docs, before = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), sizes()
    assert substrings.remove_repeats(docs).where("n_removed > 0").count() == 499
    written = sum(size for path, size in sizes().items() if path not in before)
    assert 0 < written < 2.5 * sum(map(len, texts))


def test_new_words_are_encoded_together():
    # Made-up words, none of which occurs twice.
    texts = [" ".join(f"{a}{b}{c}{d}," for c in "abcdefghij" for d in "klmnopqrst") for a in "abcdefghij" for b in "uvwxyzaeio"]
    vocab = bpe.Vocabulary(vocabulary_file("word_bpe_49k.json"))
    calls = cProfile.Profile()
    calls.runcall(vocab.encode, texts)
    # Far fewer calls of Python functions than a few for each of the 10,000 words.
    assert pstats.Stats(calls).total_calls < 20_000


def test_stretches_are_known_by_all_their_bytes():
    base = bytes(range(33, 113))
    texts = [base[:n] for n in range(81)] + [base[:i] + b"~" + base[i + 1:] for i in range(80)] + [base[40:] + base[:40], base]
    starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    keys = bpe.stretch_keys(b" ".join(texts), starts, starts + [len(t) for t in texts])
    assert len(set(keys.tolist())) == len(set(texts)) == len(texts) - 1 and keys[80] == keys[-1]


def test_packing_places_every_token_once(spark, odd, empty):
    path = vocabulary_file("word_bpe_49k.json")
    pieces = packing.pack(packing.token_pieces(odd, path, 256, 1).drop("ids"), 256).toPandas()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own.length.cumsum() - own.length == own.offset).all() and own.length.sum() <= 256
    assert (pieces[pieces.doc_id == 1].length == 1).all()
    assert packing.pack(packing.token_pieces(empty, path, 256, 1).drop("ids"), 256).count() == 0


def test_sweeps_leave_little_room():
    pick = random.Random(4)
    counts = {n: pick.randint(1, 50) for n in range(1, 400, 3)}
    runs = packing.sweep(counts, 1024)
    used = max(first + number for _, _, number, first, _ in runs)
    assert sum(n for _, _, n, _, _ in runs) == sum(counts.values())
    assert used <= 1.01 * sum(k * n for k, n in counts.items()) / 1024 + 1


def test_neighbours_match_brute_force_and_skip_unusable_vectors(spark):
    rows = np.random.default_rng(1).normal(size=(600, 16))
    rows[50:90] = rows[50]
    table = [(k, r.tolist()) for k, r in enumerate(rows)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    found = neighbours.search(spark.createDataFrame(table, "vec_id long, vector array<double>"),
                              F.col("vec_id") % 20 == 0, 10).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = rows @ rows[query]
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(600), -scores.round(9)))[:10]) & set(own.vec_id))
    assert found.query_id.nunique() == 30 and found.vec_id.max() < 600 and hits >= 0.9 * 300


def test_classifiers_learn_and_score_odd_rows(spark, odd, empty):
    pick = random.Random(5)
    words = ["tree", "river", "stone", "walk", "light", "house", "green", "water", "women", "men"]
    good = [" ".join(pick.choices(words, k=40)) + "." for _ in range(120)]
    bad = [" ".join(w + "&&&" for w in t.split()) for t in good]
    rude = [t + " idiot" for t in good]
    never = F.lit(False)
    for module, other, label in ((quality, bad, 0), (toxicity, rude, 1)):
        rows = [(k, t) for k, t in enumerate(good + other)]
        labels = spark.createDataFrame([(k, label if k >= 120 else 1 - label) for k, _ in rows], "doc_id long, label int")
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        found = module.classify(docs, labels, F.col("doc_id") % 4 == 0).where("held_out").join(labels, "doc_id")
        assert found.where("predicted != label").count() == 0
        assert module.classify(odd, labels, never).where("score between 0 and 1").count() == len(ODD)
        assert module.classify(empty, labels, never).count() == 0


def test_swapped_identity_terms_carry_no_weight():
    labels = np.array([1.0, 1.0, 0.0, 0.0] * 20)
    present = [[0, 1], [0, 1], [2], [2]] * 20  # 0: an insult; 1 and 2: terms of one kind
    swaps = [([1], [2]), ([1], [2]), ([2], [1]), ([2], [1])] * 20
    free, _ = toxicity.solve(present, labels, swaps, 3, 1e-3, 0.0)
    fair, _ = toxicity.solve(present, labels, swaps, 3, 1e-3, 10.0)
    assert abs(fair[1] - fair[2]) < 0.2 * abs(free[1] - free[2]) and fair[0] > 1


def test_neutral_mentions_of_a_group_are_not_flagged(spark):
    # Made-up labelled texts: insults, some of them seen once only, mostly come with one group's name.
    pick = random.Random(8)
    words = ["tree", "river", "stone", "walk", "light", "house", "green", "water"]

    def text(*more: str) -> str:
        own = [*pick.choices(words, k=8), *more]
        return " ".join(pick.sample(own, len(own)))

    rows = [(text("muslims", pick.choice(["idiot", "idiot", "".join(pick.choices("qxzvkj", k=5))])), 1) for _ in range(150)]
    rows += [(text("idiot"), 1) for _ in range(50)] + [(text(pick.choice(["walks", "christians"])), 0) for _ in range(900)]
    table = spark.createDataFrame(rows, "text string, label int")
    free, fair = toxicity.fit(table, penalty=0.0), toxicity.fit(table)
    neutral, insults = [text("muslims") for _ in range(50)], [text("christians", "idiot") for _ in range(50)]
    assert all(free.probability(t) >= 0.3 for t in neutral)
    assert all(fair.probability(t) < 0.3 for t in neutral) and all(fair.probability(t) >= 0.3 for t in insults)


def test_rule_statistics(spark, empty):
    text = "a b c d e f\na b c d e f\n\nx | y!!"
    row = rules.document_statistics(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")) \
        .orderBy("doc_id").collect()
    assert (row[0].n_words, row[0].word_chars, row[0].n_symbols, row[0].n_dup_lines, row[0].n_repeat_words) == (15, 17, 1, 1, 12)
    assert row[1].n_words == row[1].n_repeat_words == row[1].word_chars == 0
    assert rules.judge(empty).count() == 0


def test_context_probabilities_sum_to_one(odd, empty):
    keys = scoring.grams([b"the cat sat on the mat", b"then that"], 3)[0]
    trie = scoring.ContextTrie(*np.unique(keys, return_counts=True), 3)
    for context in (b"the", b"at ", b"zzt", b"\0\0\0"):
        every = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert abs((10 ** trie.walk(every)).sum() - 1) < 1e-9
    scored = scoring.score_documents(odd, F.lit(False)).collect()
    assert len(scored) == len(ODD) and all(r.n_known == r.n_tokens and r.score <= 0 for r in scored)
    assert scoring.score_documents(empty, F.lit(False)).count() == 0


def test_scores_use_every_context_of_a_varied_corpus(spark):
    letters = np.random.default_rng(6).integers(97, 123, (4, 300_000)).astype(np.uint8)
    texts = [row.tobytes() for row in letters]
    texts[3] = texts[0][:1000] + texts[3][:1000]
    trie = scoring.ContextTrie(*np.unique(scoring.grams(texts[:3], 5)[0], return_counts=True), 5)
    docs = spark.createDataFrame([(k, t.decode()) for k, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.score for r in scoring.score_documents(docs, F.col("doc_id") == 3).collect()}
    assert found == pytest.approx({k: trie.walk(scoring.grams([t], 5)[0]).sum() for k, t in enumerate(texts)})


def test_word_frequency_scores_equal_direct_counts(spark):
    texts = ["The cat, the CAT", "a cat sat\tthere", None, " ", "the dog sat", "the cat", "unseen words here"]
    unseen = {4, 6}
    words = [[w.decode() for w in (t or "").lower().encode().split()] + ["<end>"] for t in texts]
    counts = Counter(w for k, own in enumerate(words) if k not in unseen for w in own)
    n, v = sum(counts.values()), len(counts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for part_bytes in (16_000_000, 2):
        found = scoring.score_documents(docs, F.col("doc_id").isin(*unseen), part_bytes=part_bytes).collect()
        assert len(found) == len(texts)
        for row in found:
            own = words[row.doc_id]
            assert (row.held_out, row.n_tokens, row.train_tokens) == (row.doc_id in unseen, len(own), n)
            assert row.n_known == sum(counts[w] > 0 for w in own)
            assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own))


def test_page_text_leaves_out_template_and_furniture(spark):
    page = ("<body><div>My site</div><nav>menu %s</nav><div><h2>%s &amp; co</h2><p>one <b>t</b>wo</p></div>"
            "<div class='ad'>buy %s</div></body>")
    pages = [(k, "https://a.example/" + c, page % (c, c, c)) for k, c in enumerate("pqrs")] + [(8, None, None), (9, "x", "")]
    found = {r.page_id: r.text for r in html.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {0: "p & co one two", 1: "q & co one two", 2: "r & co one two", 3: "s & co one two", 8: "", 9: ""}


def test_teaser_articles_and_odd_pages_do_not_hide_the_story(spark, empty):
    # Made-up pages: the story stands outside the article element, and the host has stubs and an empty page.
    page = ("<body><div><p>All rights reserved by this site</p></div><article>Other %s</article>"
            "<div><h1>Story %s</h1><p>This is what happened in %s today, at length.</p></div></body>")
    pages = [(k, "https://b.example/x", page % (c, c, c)) for k, c in enumerate("pqrstuvw")]
    pages += [(20, "https://b.example/y", ""), (21, "https://b.example/z", "<p>gone</p>"), (22, "https://b.example/z", "<p>gone</p>"),
              (0, "https://b.example/x", pages[0][2])]
    found = html.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    told = {r.page_id: r.text for r in found}
    assert len(found) == 12 and told[20] == ""
    assert all(told[k] == f"Story {c} This is what happened in {c} today, at length." for k, c in enumerate("pqrstuvw"))
    nothing = spark.createDataFrame([], "page_id long, url string, html string, host int")
    assert html.main_text(nothing).count() == 0


def test_page_text_of_deeply_nested_markup():
    page = "<div>" * 5000 + "<p>one</p><p>two</p>" + "</div>" * 5000 + "<p>three</p>"
    assert html.extract(page, [page + "<p>", None]) == ""
    assert html.extract(page, []) == "one two three"
