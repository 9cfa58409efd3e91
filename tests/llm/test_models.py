import random

import numpy as np
from pyspark.sql import functions as F

from authlens.llm import language, secret_scan

from .rows import ODD_TEXTS, documents

SYLLABLES = {"en": "th er ing on the and of", "fr": "eau é oi que les ment è", "de": "sch ung ü ein der ß keit"}


def _text(rng, lang, words=60):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words))


def test_held_out_languages_are_told_apart(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, lang), lang) for i in range(100) for lang in SYLLABLES]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.train(docs, F.col("doc_id") % 3 != 1)
    names, scores, odd = found.predict([r[1] for r in rows if r[0] % 3 == 1])
    assert np.mean([a == r[2] for a, r in zip(names, [r for r in rows if r[0] % 3 == 1])]) > 0.98
    assert not any(odd) and all(0 <= s <= 1 for s in scores)
    names, scores, odd = found.predict(["", "12 !?", "жцч щшю ыэъ " * 20, "xkq jzv qqj zxk " * 20])
    assert names[:2] == ["und", "und"] and list(scores[:2]) == [0, 0] and all(odd)


def test_a_text_scores_alike_alone_and_in_company():
    rng = random.Random(2)
    texts = [_text(rng, lang, 20) for lang in SYLLABLES]
    alphabet = language.Alphabet.of(texts)
    x, starts = alphabet.encode(["", *texts, ""])
    together = language.packed(x, starts[:-1][np.diff(starts) > 0])
    alone = [language.packed(alphabet.encode([t])[0], np.array([0])) for t in texts]
    assert (together == np.concatenate(alone)).all()


def test_probabilities_of_one_context_add_up():
    rng = np.random.default_rng(3)
    keys, counts = np.unique(language.packed(rng.integers(0, 5, 4000), np.array([0])), return_counts=True)
    model = language.KneserNey(keys, counts.astype(float), 5)
    for a, b, c in ((1, 2, 3), (4, 4, 0), (3, 3, 3)):
        after = np.array([language.packed(np.array([a, b, c, d]), np.array([0]))[-1] for d in range(5)])
        assert abs(np.exp2(model.log2(after)).sum() - 1) < 0.02


def test_one_frequent_text_hides_no_language(spark):
    rng = random.Random(4)
    rows = [(_text(rng, "en"), "en")] * 20_000 + [(_text(rng, lang), lang) for lang in ("de", "fr") for _ in range(60)]
    found = language.train(spark.createDataFrame(rows, "text string, lang string"), F.lit(True), per_language=50)
    assert found.languages == ["de", "en", "fr"]
    assert found.predict([_text(rng, "de"), _text(rng, "fr")])[0] == ["de", "fr"]


def test_many_languages_with_large_alphabets(spark, monkeypatch):
    """Made up: 12 languages of 1,500 letters each, taken from two ranges that they share."""
    rng, letters = random.Random(5), {}
    for i in range(12):
        own = random.Random(i)
        letters[f"x{i}"] = own.sample([chr(c) for c in range(0x4E00 if i % 2 else 0xAC00, (0x4E00 if i % 2 else 0xAC00) + 6000)], 1500)
    text = lambda lang: "".join(rng.choices(letters[lang], range(1500, 0, -1), k=120))
    rows = [(text(lang), lang) for lang in letters for _ in range(60)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    for table in (language.TABLE_SIZE, 100):  # with and without room for all known sequences
        monkeypatch.setattr(language, "TABLE_SIZE", table)
        found = language.train(docs, F.lit(True))
        assert set(found.languages) == set(letters)
        asked = [lang for lang in letters for _ in range(10)]
        assert np.mean([a == b for a, b in zip(found.predict([text(lang) for lang in asked])[0], asked)]) > 0.95


def test_languages_of_odd_rows_and_without_labels(spark):
    docs = documents(spark, ODD_TEXTS)
    for found in (language.train(docs, F.lit(True)), None):
        rows = docs.select("doc_id", language.identify(docs, found).alias("f")).orderBy("doc_id").collect()
        assert len(rows) == len(ODD_TEXTS) and [r.f.lang_pred for r in rows[:4]] == ["und"] * 4
    assert language.train(docs.limit(0), F.lit(True)) is None


# Made-up secrets and things that only look like some.
TEXTS = {
    'API_KEY = "abcDEF123"': [("assign", 0, 20)], "token: short": [], "token: longer": [("assign", 0, 13)],
    "AKIA" + "A1" * 8: [("access", 0, 20)], "AKIA" + "A" * 15: [], "x " + "0a" * 12: [("hex", 2, 26)], "0a" * 11: [],
    "password=" + "ab" * 12: [("assign", 0, 33), ("hex", 9, 33)], "ſecret=abcdefgh": [], "secret\n=abcdefgh": [],
}


def test_patterns():
    for text, wanted in TEXTS.items():
        assert [(secret_scan.KINDS[k], a, b) for a, k, b in secret_scan.pattern_spans(text)] == wanted, text


def test_network_recalls_held_out_secrets_and_leaves_the_rest(spark):
    rng = random.Random(7)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=32))
    said = lambda: _text(rng, rng.choice(list(SYLLABLES)), 5)
    made = lambda i: f"{said()} " + (f"token = \"{key()}\"", f"4{rng.randrange(10**15):015d} {said()} mail.{i}@host{i}.example.com")[i % 2] + f" {said()}"
    docs = documents(spark, [made(i) for i in range(600)])
    network = secret_scan.train(docs)
    # A key without its usual beginning, which no pattern matches.
    unseen = [f"{said()} {key()[:22]} {said()}" for _ in range(100)]
    plain = [made(2 * i + 1) for i in range(100)]
    assert sum(bool(s) for s in secret_scan.find_spans(unseen, network)) >= 80
    assert sum(bool(s) for s in secret_scan.find_spans(plain, network)) <= 2


def test_wanted_recall_holds_where_secrets_are_few():
    rng = np.random.default_rng(9)
    codes, labels = rng.integers(0, 256, (1000, secret_scan.WIDTH), np.uint8), np.arange(1000) % 50 == 0
    network = secret_scan.Network.new()
    network.calibrate(codes, labels.astype(float), 0.95)
    assert (network.probability(codes[labels]) >= network.threshold).mean() >= 0.95


def test_sample_holds_secrets_that_stand_behind_many_links(spark):
    # Made-up links and tokens.
    links = [" ".join(f"https://host{i}.example.com/page{j}" for j in range(50)) for i in range(40)]
    tokens = [f"token = {i:04d}abcdefghijkl" for i in range(40)]
    found = secret_scan.labelled_findings(documents(spark, links + tokens), "text", 20_000, 100)
    assert found["secret"].value_counts().to_dict() == {False: 50, True: 40}


def test_secrets_of_odd_rows(spark):
    docs = documents(spark, [*ODD_TEXTS, "a password=abcdefgh b"])
    assert secret_scan.train(docs) is None and secret_scan.train(docs.limit(0)) is None
    rows = secret_scan.span_digests(docs, None).orderBy("doc_id").collect()
    assert [r.spans for r in rows] == [""] * len(ODD_TEXTS) + ["assign:2:19"]
    clean = [r[0] for r in docs.orderBy("doc_id").select(secret_scan.redact(docs["text"], None)).collect()]
    assert clean == [*ODD_TEXTS, "a [secret] b"]
