"""Vector search, language identification, language model, quality scores and piece encoding."""

import collections
import math
import random
import re
from fractions import Fraction

import numpy as np
import pytest
import sentencepiece

from starlane.llm import inner_products, language, maxent, pieces, quality
from starlane.llm.vocabulary import SPACE, read_vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def test_top_products_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=12) * rng.choice([0.1, 1, 5])], 3) for i in range(400)]
    rows += [(400 + i, rows[7][1], 0) for i in range(60)]  # a popular vector: ties go to smaller ids
    rows += [(500, None, 0), (501, [1.0, None], 0), (502, [float("nan")] * 12, 0), (503, [float("inf")], 0), rows[3]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int").repartition(3)
    vectors = inner_products.scaled_vectors(table)
    got = inner_products.top_products(vectors.where("vec_id % 50 = 0"), vectors).collect()
    scaled = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v, _ in rows[:460]}
    expected = []
    for q in range(0, 460, 50):
        best = sorted((-int(scaled[q] @ v), i) for i, v in scaled.items() if i != q)[:5]
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == expected
    none = inner_products.scaled_vectors(table.limit(0))
    assert inner_products.top_products(none, none).count() == 0


def test_forward_pass_sums_all_segmentations():
    names = ["", SPACE, SPACE + "a", "a", "b", "ab", "aba", "ba"]
    counts = np.random.default_rng(6).random((len(names), 2)) * 9
    model = language.Model(["x", "y"], np.array([0.5, 0.5]), names, counts)

    def total(word, k):
        if not word:
            return 1.0
        return sum(model.probabilities[names.index(word[:n]) if word[:n] in names[1:] else 0, k] * total(word[n:], k)
                   for n in range(1, len(word) + 1) if n == 1 or word[:n] in names[1:])

    words = ["a", "abab", "zab", "b", "ababababa"]
    assert np.allclose(language.Scorer(model).forward(words),
                       np.log([[total(SPACE + w, k) for k in (0, 1)] for w in words]))


def test_long_words_are_summed_whole():
    names = ["", SPACE, "a", "ab", "aba", "ba", "ab" * 8]
    counts = np.random.default_rng(6).random((len(names), 2))
    model = language.Model(["x", "y"], np.array([0.5, 0.5]), names, counts)
    word = SPACE + "ab" * 400 + "z" * 90
    exact = []
    for k in (0, 1):
        chance = [Fraction(float(p)) for p in model.probabilities[:, k]]
        total = [Fraction(1)]
        for end in range(1, len(word) + 1):
            ways = [(n, names.index(p)) for n in range(1, min(end, 16) + 1)
                    if (p := word[end - n:end]) in names[1:]] + ([(1, 0)] if word[end - 1] not in names else [])
            total.append(sum(total[end - n] * chance[i] for n, i in ways))
        exact.append(math.log(total[-1].numerator) - math.log(total[-1].denominator))
    assert np.allclose(language.Scorer(model).forward(["b", word[1:], "a"])[1], exact)


def test_a_full_word_cache_changes_no_score():
    rng = random.Random(3)
    names = ["", SPACE, *"abcdefgh"]
    model = language.Model(["x", "y"], np.array([0.5, 0.5]), names, np.random.default_rng(1).random((10, 2)))
    texts = [" ".join("".join(rng.choices("abcdefgh", k=2)) for _ in range(20)) for _ in range(60)]
    small, large = language.Scorer(model, cached=30), language.Scorer(model)
    for i in range(0, 60, 5):
        assert np.allclose(small.texts(texts[i:i + 5]), large.texts(texts[i:i + 5]))


def test_languages_of_held_out_texts(spark, vocabulary):
    rng = random.Random(7)
    words = {"en": "the house and with this that there from water people".split(),
             "de": "das Haus und mit dieses jener dort aus Wasser Leute".split()}
    rows = [(i, " ".join(rng.choices(words[k], k=20)), k, "s") for i, k in enumerate(["en", "de", "en"] * 30)]
    rows += [(900, None, "en", "s"), (901, "", "en", "s"), (902, "12 34!", "de", "s"), (903, rows[0][1], None, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string")
    model = language.learn(docs.where("doc_id % 2 = 0 or doc_id > 899"), vocabulary)
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert all(got[i].lang_pred == k for i, _, k, _ in rows[:90])
    assert [got[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "en"]
    assert all(0 <= r.lang_score <= 1 for r in got.values())
    nothing = language.learn(docs.limit(0), vocabulary)
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_language_model_counts_and_gain(spark):
    rng = random.Random(8)
    pairs = [("good", "morning"), ("blue", "sky"), ("Old", "tree"), ("é", "ü"), ("w" * 80, "end")]
    texts = [" ".join(w for _ in range(30) for w in rng.choice(pairs)) for _ in range(150)] + [None, "", "never seen"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    training = docs.where("doc_id % 5 != 0")
    counts = maxent.count_words(training)
    scores = maxent.score_texts(docs, counts, maxent.train(training, counts)).collect()
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None]
    seen = collections.Counter(w for i, t in enumerate(texts) if i % 5 for w in words(t))
    total = sum(seen.values()) + len(seen) + 1
    for r in scores:
        tokens = words(texts[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(w in seen for w in tokens))
        assert math.isclose(r.base_score, sum(math.log10((seen[w] + 1) / total) for w in tokens), abs_tol=1e-9)
    held = [r for r in scores if r.doc_id % 5 == 0]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)  # less negative: the model predicts better


def test_language_model_with_rare_words_looked_up(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"common w{i % 40} w{i % 7}") for i in range(80)], "doc_id long, text string")
    counts = maxent.count_words(docs)
    run = lambda: {r.doc_id: (r.n_known, round(r.base_score, 9), round(r.score, 9))
                   for r in maxent.score_texts(docs, counts, maxent.Model(counts)).collect()}
    whole = run()
    monkeypatch.setattr(maxent, "KNOWN", maxent.OWN_CLASS + 1)
    assert run() == whole


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    good = [(i, " ".join(word() for _ in range(40)) + ".", 1) for i in range(0, 240, 2)]
    bad = [(i, " ".join(word().upper() + "!!" for _ in range(40)), 0) for i in range(1, 240, 2)]
    docs = spark.createDataFrame(good + bad + [(900, None, 1), (901, "", None)], "doc_id long, text string, label int")
    model = quality.fit(docs.select("doc_id", "text"), docs.where("doc_id % 5 != 0").select("doc_id", "label"))
    got = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert min(got[i] for i, _, _ in good if i % 5 == 0) > 0.5 > max(got[i] for i, _, _ in bad if i % 5 == 0)
    assert got[900] == got[901] and 0 <= got[900] <= 1
    one = quality.fit(docs.select("doc_id", "text"), docs.where("label = 1").select("doc_id", "label"))
    assert quality.score_quality(docs, one).where("score > 0.9").count() == 242


def test_quality_separates_texts_that_differ_in_vocabulary_only(spark):
    # Made-up words: good and bad ones have the same endings and lengths.
    rng = random.Random(5)
    endings = ["ing", "ers", "ion", "ely"]
    words = {1: [a + e for a in ("gard", "riv", "mount") for e in endings],
             0: [a + e for a in ("casi", "lot", "jackp") for e in endings]}
    shared = ["the", "and", "of", "with"]
    rows = [(i, " ".join(rng.choice(words[i % 2] if rng.random() < 0.3 else shared) for _ in range(60)), i % 2)
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.fit(docs.select("doc_id", "text"), docs.where("doc_id < 300").select("doc_id", "label"))
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 1) for i in range(300, 400))


def test_pieces_equal_the_vocabulary_s_own_encoding(spark, vocabulary):
    rng = random.Random(10)
    texts = ["Hello world", "  two   blanks ", "", "\n\n x\t", "🙂 Ꮳé", " " * 40, "a" * 300, "hahaha bananana", "中文字符",
             "MERCHANTABILITY, FITNESS FOR A PURPOSE", "x=1;y=2 (z)...", "nul\0byte", "long" * 20_000]
    texts += ["".join(rng.choices("abcdeéhnst  aeio.,\n", k=200)) for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string").repartition(2)
    got = {r.doc_id: r for r in pieces.decode_texts(pieces.encode_texts(docs, vocabulary), vocabulary).collect()}
    own = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.proto)
    for i, text in enumerate(texts):
        assert got[i].token_ids == own.encode(text) and got[i].decoded == text
    assert got[-1].token_ids is None and got[-1].decoded is None
    both = {r.doc_id: r for r in pieces.encode_and_decode(docs, vocabulary).collect()}
    assert both == got
    assert pieces.encode_texts(docs.limit(0), vocabulary).count() == 0


def test_decoding_bytes_that_form_no_character(spark, vocabulary):
    rows = spark.createDataFrame([(0, [vocabulary.bytes[0xC3]])], "doc_id long, token_ids array<int>")
    assert pieces.decode_texts(rows, vocabulary).first().decoded == "�"
