"""Corpus operators on small tables against plain Python versions and exact round trips.

All texts here are made up for the tests.
"""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from touchline.llm import byte_pairs, chats, hidden_markov, jobs, language, mixing, near_copies, quality, toxicity, url_rules, vector_graph
from touchline.llm.components import connected_components

WORDS = "river stone cloud market window garden letter bridge silver winter paper music".split()
DOCS = "doc_id long, text string, lang string, source string"


def prose(seed: int, size: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"{a}{b}" for a, b in zip(rng.choice(WORDS, size), rng.integers(0, 500, size), strict=True))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Copies, near copies, repeated rows, nulls in every column, and empty, blank and very long texts."""
    base = prose(1, 300)
    rows = [(1, base, "en", "a"), (2, base, "en", "a"), (3, base + " more", "en", "b"), (3, base + " more", "en", "b"),
            (4, prose(2, 400), "de", None), (5, None, None, "a"), (6, "", "en", "b"), (7, " \n\t", "fr", "c"), (None, "one word", "en", "c"),
            (8, "x" * 50_000, "en", "c"), (9, prose(3, 20_000), "en", "b"), (10, "été  naïve　<|endoftext|> end ", "fr", "a"),
            (11, prose(2, 400).upper(), "de", None)]
    return spark.createDataFrame(rows, DOCS)


def test_encoding_agrees_with_the_tokenizer_and_decodes_exactly(odd_docs):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))
    got = byte_pairs.encode_documents(odd_docs, jobs.read_tokenizer(), keep_tokens=True).collect()
    want = Counter((r.doc_id, r.text or "", tuple(plain.encode(r.text or "", add_special_tokens=False).ids)) for r in odd_docs.collect())
    assert Counter((r.doc_id, r.decoded, tuple(r.ids)) for r in got) == want
    assert byte_pairs.encode_documents(odd_docs.limit(0), jobs.read_tokenizer()).isEmpty()


def test_very_long_white_space_is_encoded_like_any_other():
    definition = jobs.read_tokenizer()
    plain, coder = Tokenizer.from_str(definition), byte_pairs.ChunkEncoder(byte_pairs.load_encoding(definition))
    for text in (" " * 2_000_000 + "word", "a\n" + "\n" * 2_000_000, "x" + " \n" * 200_000 + "<|endoftext|> y", " " * 150_000 + "\tz " + "\u3000" * 150_000 + "ü"):
        ids = coder.encode(text.encode(), np.array([len(text.encode())]))
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids


def test_corpus_ends_as_token_ids(odd_docs, spark):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))
    docs = odd_docs.selectExpr("*", "length(text) AS mix_position")
    got = corpus_pipeline.encode(spark, docs, "").collect()
    want = Counter((r.doc_id, r.mix_position, tuple(plain.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect())
    assert Counter((r.doc_id, r.mix_position, tuple(r.ids)) for r in got) == want


def test_shared_chunks_are_encoded_once():
    coder = byte_pairs.ChunkEncoder(byte_pairs.load_encoding(jobs.read_tokenizer()))
    text = prose(4, 3000).encode()
    ends = byte_pairs.chunk_ends(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    first = coder.encode(text, ends)
    encoded = coder.encoded_chunks
    assert encoded > 5 and (coder.encode(text, ends) == first).all() and coder.encoded_chunks == encoded


def test_longest_url_rule_wins(spark):
    urls = ["https://a.example.net/en/x?q", "http://example.net/fr/", "http://EXAMPLE.com/de/1#x", "http://ample.com/de/", "http://net", None, "no url",
            "http://example.net/english"]
    rules = spark.createDataFrame([*jobs.URL_RULES, ("example.net", "/eng", "allow")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id int, url string, size string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {0: ("a.example.net", "example.net/en/", "allow"), 1: ("example.net", "net/", "block"), 2: ("example.com", "example.com/de/", "block"),
                   3: ("ample.com", None, "allow"), 4: ("net", None, "allow"), 5: ("", None, "allow"), 6: ("", None, "allow"),
                   7: ("example.net", "example.net/eng", "allow")}
    assert url_rules.judge_urls(pages.limit(0), rules).isEmpty()


def test_mix_meets_targets_within_limits(odd_docs):
    got = mixing.mix_documents(odd_docs, block_words=64).toPandas()
    assert len(got) == odd_docs.count() and (got.taken <= 3 * got["size"]).all()
    sums = got.groupby(["source_size", "target"]).taken.sum()
    assert all(abs(taken - target) <= 1 for (_, target), taken in sums.items())
    assert abs(got.taken.sum() - got["size"].sum()) <= 4
    again = mixing.mix_documents(odd_docs.repartition(3), block_words=64).toPandas()
    assert sorted(map(str, again.values.tolist())) == sorted(map(str, got.values.tolist()))
    assert mixing.mix_documents(odd_docs.limit(0)).isEmpty()


def test_mixed_corpus_interleaves_sources_and_copies(spark, odd_docs):
    docs = spark.createDataFrame([(i, prose(i, 50), "en", "abc"[i % 3]) for i in range(300)], DOCS)
    mixed = mixing.repeat_by_mix(docs, block_words=50).collect()
    assert [r.mix_position for r in mixed] == sorted({r.mix_position for r in mixed}) and len(mixed) == 300
    # Weights are 1, 2 and 3, so any 60 documents in a row hold about 10, 20 and 30 of the sources.
    for start in range(0, 240, 20):
        part = Counter(r.source for r in mixed[start:start + 60])
        assert all(abs(part[s] - n) <= 3 for s, n in (("a", 10), ("b", 20), ("c", 30)))
    places = {}
    for n, r in enumerate(mixed):
        places.setdefault(r.doc_id, []).append(n)
    assert max(map(len, places.values())) == 2 and all(b - a > 100 for a, b in (p for p in places.values() if len(p) == 2))
    taken = mixing.mix_documents(odd_docs, block_words=64).toPandas()
    want = sum(round(t / s) for t, s in zip(taken.taken, taken["size"], strict=True) if s)
    assert mixing.repeat_by_mix(odd_docs, block_words=64).count() == want


def test_near_copies_keep_one_of_each_group(odd_docs):
    got = {(r.doc_id, r.component_id) for r in near_copies.link_near_copies(odd_docs).collect()}
    assert got == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 7), (None, None), (8, 8), (9, 9), (10, 10), (11, 4)}
    kept = near_copies.drop_near_copies(odd_docs.withColumn("repeated", odd_docs.doc_id))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8, 9, 10]
    assert near_copies.link_near_copies(odd_docs.limit(0)).isEmpty()


def test_sketch_estimates_similarity_and_fills_for_any_size():
    values = np.arange(3000, dtype=np.uint64)
    sets = [values[:2000], values[1000:], values[:1]]
    row = np.repeat(np.arange(3), [len(s) for s in sets])
    sketch = near_copies.fast_sketch(np.concatenate(sets), row, 3, 120)
    assert (sketch != np.uint64(0xFFFFFFFFFFFFFFFF)).all()
    assert abs((sketch[0] == sketch[1]).mean() - 1 / 3) < 0.15


def test_quality_counts_and_guarantee(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.judge_quality(odd_docs, labels).collect()}
    assert got[1].kept and not got[5].kept and got[8].base_failed and got[9].n_words == 20_000
    good = [(i, prose(i, 60), "en", "a") for i in range(1500)]
    junk = [(i, " ".join(w + "###" for w in prose(i, 60).split()), "en", "a") for i in range(1500, 1600)]
    docs = spark.createDataFrame(good + junk, DOCS)
    labels = spark.createDataFrame([(i, int(i < 1500)) for i in range(0, 1600)], "doc_id long, quality int")
    verdict = {r.doc_id: r.kept for r in quality.judge_quality(docs, labels).collect()}
    assert sum(not verdict[i] for i in range(1500)) <= 0.02 * 1500 and not any(verdict[i] for i in range(1500, 1600))


def test_few_good_labels_suffice_to_reject_junk(spark):
    # Junk made up for this test: every tenth word ends in a symbol.
    junk = [(i, " ".join(w + "#" * (k % 10 == 0) for k, w in enumerate(prose(i, 60).split())), "en", "a") for i in range(300, 340)]
    docs = spark.createDataFrame([(i, prose(i, 60), "en", "a") for i in range(300)] + junk, DOCS)
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(320)], "doc_id long, quality int")
    kept = [r.doc_id for r in quality.judge_quality(docs, labels).where("kept").collect()]
    assert max(kept) < 300 and len(kept) >= 0.98 * 300


def test_no_good_document_is_rejected_where_that_catches_no_junk(spark):
    # Junk made up for this test holds symbols; some good texts repeat a line.
    good = [(i, prose(i, 60) + "\nsame line" * (2 + i % 7 if i % 100 == 0 else 0), "en", "a") for i in range(1500)]
    junk = [(i, prose(i, 60).replace(" ", "# "), "en", "a") for i in range(1500, 1550)]
    docs = spark.createDataFrame(good + junk, DOCS)
    labels = spark.createDataFrame([(i, int(i < 1500)) for i in range(1550)], "doc_id long, quality int")
    assert {r.doc_id for r in quality.judge_quality(docs, labels).where("kept").collect()} == set(range(1500))


def test_used_up_documents_follow_the_binomial_test(spark):
    from math import comb

    rows = spark.createDataFrame([(n,) for n in (0, 193, 194, 321, 2076)], "n long")
    for n, k in rows.select("n", quality.most_used(rows.n, 0.02, 0.02)).collect():
        below = [sum(comb(n, j) * 0.02 ** j * 0.98 ** (n - j) for j in range(m)) for m in (k, k + 1)]
        assert below[0] <= 0.02 < below[1]


def test_binomial_tail_is_exact(spark):
    from math import comb

    rows = spark.createDataFrame([(0, 700), (3, 900), (12, 2000)], "k long, n long")
    for r in rows.select("k", "n", quality.binomial_tail(rows.k, rows.n, 0.01).alias("p")).collect():
        assert r.p == pytest.approx(sum(comb(r.n, j) * 0.01 ** j * 0.99 ** (r.n - j) for j in range(r.k + 1)), rel=1e-9)


def test_toxic_stems_are_learned_and_seen_through_disguise(spark):
    # "grumbolt" is an insult made up for this test.
    rows = [(i, prose(i, 40).replace(" ", " grumbolt ", 3 if i % 4 == 0 else 0), "en", "a") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, DOCS), labels)
    assert any(s.startswith("grum") for s in model.stems)
    asked = spark.createDataFrame([(1, prose(900, 30).replace(" ", " GRUMB0LT ", 3)), (2, "a river stone"), (3, None), (4, "")], "doc_id long, text string")
    assert [r.predicted for r in toxicity.score_toxicity(asked, model, keep=["doc_id"]).orderBy("doc_id").collect()] == [1, 0, 0, 0]
    empty = toxicity.fit_toxicity(spark.createDataFrame([], DOCS), labels.limit(0))
    assert toxicity.score_toxicity(asked, empty, keep=["doc_id"]).where("predicted = 1").isEmpty()


def test_language_of_held_out_texts(spark):
    parts = {"aa": ["kala", "miko", "sanu", "relo"], "bb": ["strug", "pfent", "gloch", "brant"]}
    rng = np.random.default_rng(6)
    rows = [(i, " ".join("".join(rng.choice(parts[lang], 2)) for _ in range(30)), lang, "a") for i in range(200) for lang in parts]
    docs = spark.createDataFrame(rows, DOCS)
    model = language.fit_languages(docs.where("doc_id >= 50"))
    got = language.detect_languages(docs.where("doc_id < 50"), model, keep=["lang"]).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 98
    odd = spark.createDataFrame([(1, None), (2, "123 !"), (3, "")], "doc_id long, text string")
    assert {r.lang_pred for r in language.detect_languages(odd, model, keep=["doc_id"]).collect()} == {"und"}


def test_forward_recursion_equals_the_sum_over_all_paths():
    rng, k = np.random.default_rng(7), 3
    symbols = rng.uniform(size=(hidden_markov.SYMBOLS, k))
    model = hidden_markov.States(np.full(k, 1 / k), np.full(k, 1 / k), rng.dirichlet(np.ones(k), k), symbols / symbols.sum(axis=0))
    texts = [rng.integers(0, hidden_markov.SYMBOLS, n) for n in (4, 1, 3)]
    for text, got in zip(texts, hidden_markov.log_likelihoods(model, texts), strict=True):
        total = 0.0
        for path in np.ndindex(*[k] * len(text)):
            chance = model.first[path[0]] * model.symbols[text[0], path[0]]
            for a, b, s in zip(path[:-1], path[1:], text[1:], strict=True):
                chance *= model.moves[a, b] * model.symbols[s, b]
            total += chance
        assert got == pytest.approx(np.log10(total))


def test_text_scores_count_all_training_words(spark, odd_docs):
    rows = odd_docs.selectExpr("*", "coalesce(doc_id = 2, false) AS held_out")
    got = hidden_markov.score_texts(rows).collect()
    texts = [(r.text or "", r.held_out) for r in rows.collect()]
    total = sum(len(re.findall(r"[^\x20\x09-\x0D]+", t)) + 1 for t, held in texts if not held)
    assert len(got) == len(texts) and {r.train_tokens for r in got} == {total}
    assert all(np.isfinite(r.score) and r.score < 0 for r in got)
    assert hidden_markov.score_texts(rows.limit(0)).isEmpty()


def test_linked_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(300, 16))
    vectors = np.concatenate((base, base[:40] + 0.05 * rng.normal(size=(40, 16)), base[:20], base[:1] + 0.02 * rng.normal(size=(60, 16))))
    rows = [(i, v.tolist(), i % 300 % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [None] * 16, 1), (903, [float("nan")] * 16, 1), (904, base[0].tolist(), None), (905, [], 0)]
    got = {r.vec_id: r for r in vector_graph.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    found = sum(got[i].n_links for i in range(len(rows)))
    assert 0.9 * linked.sum() <= found <= linked.sum() and linked.sum() > 1000
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 906))


def test_snapshots_collapse_into_the_longest_conversation(spark):
    # Turns made up for this test.
    log = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (2, 0, "user", "hi"), (3, 0, "user", "hi"), (3, 1, "assistant", "hello"),
           (4, 0, "user", None), (4, 0, "user", None), (5, 0, "user", "bye")]
    got = chats.render_conversations(spark.createDataFrame(log, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.n_turns, r.copies, r.text) for r in got} == {
        (1, 2, 2, "<|user|>\nhi\n<|assistant|>\nhello\n"), (4, 1, 1, "<|user|>\n\n"), (5, 1, 1, "<|user|>\nbye\n")}


def test_components_of_paths_stars_and_random_links_match_union_find(spark):
    rng = random.Random(4)
    links = [(n, n + 1) for n in range(100, 140)] + [(200, n) for n in range(180, 230)] + [(7, 7)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)] * 2
    leader = {}

    def find(node):
        while leader.setdefault(node, node) != node:
            node = leader[node]
        return node

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        leader[high] = low
    linked = {n for a, b in links if a != b for n in (a, b)}
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in got) == sorted((n, find(n)) for n in linked)
