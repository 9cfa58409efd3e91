import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from authlens.llm import personal_data
from tests.llm.rows import ODD_TEXTS, documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def by_hand(text):
    """Places of personal data by the plainest patterns, one match after the other."""
    places = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]:
                places.append(f"{kind}:{m.start()}:{m.end()}")
    return places


def test_places_equal_a_plain_search_of_each_text(spark):
    pick = random.Random(5)
    # Made up: random characters that personal data consists of.
    texts = ["".join(pick.choices("0123456789.@ -+()a%ß漢", k=pick.choice([5, 40, 200]))) for _ in range(400)]
    texts += ["4111 1111-1111 1111", "a@b.c%d@e.f", "a.b@c.d.@e.f.", "a@b." * 50, "1 " * 500, "0001.2.3.255 256.1.1.1", "+1 (234) 555-12345  +123456789."]
    rows = personal_data.span_digests(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        places = by_hand(texts[row.doc_id])
        assert row.spans.split(",") == places or (row.spans, places) == ("", [])
        assert row.base_sha256 == hashlib.sha256(",".join(places).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(p.startswith(k) for p in places) for k in PLAIN]


def test_odd_texts_and_ids_give_one_row_each(spark):
    long_runs = ["1" * 300_000, "a" * 300_000 + "@b.cd", "1.1.1.1 " * 20_000]
    ids = [None, 1, 1] + list(range(2, len(ODD_TEXTS) + 2))
    rows = personal_data.span_digests(documents(spark, ODD_TEXTS + long_runs, ids[: len(ODD_TEXTS) + 3])).collect()
    assert len(rows) == len(ODD_TEXTS) + 3
    assert sorted(r.n_email + r.n_ip for r in rows)[-3:] == [0, 1, 20_000]
    assert personal_data.span_digests(documents(spark, ["x"]).limit(0)).count() == 0


@pytest.fixture(scope="module")
def letters(spark):
    """Made up: a name that only stands beside one address, in changing words, and others."""
    near = [f"note {w} from Quimby at q@mail.example about {w}s and the rest" for w in ("apple", "pear", "plum", "fig")]
    return documents(spark, near + ["Quimby came by the house", "the rest of the note"] + [f"the note from {i} and the rest about {i} at home" for i in range(30)])


def test_words_that_reveal_an_entity_are_found_everywhere(letters):
    found = {r.doc.doc_id: {t.word for t in r.terms} for r in personal_data.find(letters, threshold=0.7).collect()}
    assert found[4] == {"quimby"} and "quimby" in found[0]
    assert not found[5] and not any(found[i] for i in range(6, 36))


def test_frequent_words_are_counted_before_any_join(letters):
    rows = letters.select(F.col("doc_id").alias("row"), "text", personal_data.entities("text").alias("entities"))
    words = personal_data.revealing_words(rows, threshold=0.7, contexts=3)
    plan = words._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate explode" in plan and "LeftSemi" not in plan
    assert "quimby" in {r.word for r in words.collect()}


def test_copies_of_one_text_prove_nothing(spark):
    copies = documents(spark, ["note from Quimby at q@mail.example today"] * 9 + ["the house"] * 20)
    assert personal_data.find(copies).where(F.size("terms") > 0).count() == 0


def test_sanitised_texts_keep_everything_else(spark, letters):
    clean = {r.doc_id: r for r in personal_data.sanitise(letters, threshold=0.7, remove_at=2.0).collect()}
    assert clean[4].text == "[word] came by the house" and clean[4].key == "y"
    assert "[email] about" in clean[0].text and "Quimby" not in clean[0].text
    gone = {r.doc_id: r.text for r in personal_data.sanitise(letters, threshold=0.7, remove_at=0.7).collect()}
    assert gone[4] == " came by the house"
    # The card number runs into the address: neither may stay in part.
    texts = ["ß 411111111111111 1.2.3.4 x", None, "", "a@b.cd " * 200]
    rows = {r.doc_id: r.text for r in personal_data.sanitise(documents(spark, texts)).collect()}
    assert rows == {0: "ß [card][ip] x", 1: None, 2: "", 3: "[email] " * 200}
