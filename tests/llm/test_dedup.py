import random

from pyspark.sql import functions as F

from authlens.llm import line_dedup, simhash
from authlens.llm.components import connected_components

from .rows import ODD_TEXTS, documents


def _groups(items, linked):
    """Smallest member reachable from each item, by brute force."""
    root = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if linked(a, b) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (None, 3), (301, 300), (300, 301)]
    found = dict(connected_components(spark.createDataFrame(links, "x long, y long")).collect())
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 300: 300, 301: 300}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_near_fingerprints_are_all_found(spark):
    rng = random.Random(8)
    bits = {rng.getrandbits(64) for _ in range(60)}
    for base in list(bits)[:40]:
        near = base
        for _ in range(5):
            near ^= 1 << rng.randrange(64)
            bits.add(near)
    signed = [b - (b >> 63 << 64) for b in bits]
    found = {(r.a, r.b) for r in simhash.fingerprint_links(spark.createDataFrame([(b,) for b in signed], "f long")).collect()}
    apart = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count()
    assert found == {(a, b) for a in signed for b in signed if a < b and apart(a, b) <= 2}


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(200)]
    texts = list(ODD_TEXTS)
    for _ in range(15):
        words = rng.choices(vocabulary, k=300)
        texts.append(" ".join(words))
        words[rng.randrange(300)] = "Other"
        texts += [" ".join(words), " ".join(words).upper()]
    prints = [simhash.fingerprint(t) & (2**64 - 1) for t in texts]
    root = _groups(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert {i: r.component_id for i, r in found.items()} == root
    assert all(found[i].fingerprint == f"{p:016x}" for i, p in enumerate(prints))


def test_fingerprint_hashes_as_spark_does(spark):
    # Of a text that is one shingle, every bit is that shingle's hash.
    assert simhash.fingerprint("Two  Words") == spark.range(1).select(F.xxhash64(F.lit("two words"))).first()[0]


def test_near_duplicates_without_ids_and_rows(spark):
    rows = simhash.near_duplicates(documents(spark, ["a b", "a b", "c d e"], [None, 7, None])).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in rows) == [("7", "7"), ("None", "7"), ("None", "None")]
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


PASSAGE = "\n".join(" ".join(f"p{i}w{j}" for j in range(12)) for i in range(8))
LONG_LINE = " ".join(f"long{i}" for i in range(60))


def test_repeated_passages_go_and_clean_text_stays(spark):
    own = ["\n".join(f"document {d} line {i} says something of its own, at length" for i in range(d + 2)) for d in range(5)]
    texts = [f"{o}\n{PASSAGE}\n{LONG_LINE}\nend of {d}" for d, o in enumerate(own)]
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_chunks(documents(spark, texts)).collect()}
    assert rows[0].text == texts[0] and rows[0].removed_chunks == 0
    for d in range(1, 5):
        assert own[d] in rows[d].text and f"end of {d}" in rows[d].text and LONG_LINE not in rows[d].text
        assert not any(line in rows[d].text for line in PASSAGE.split("\n"))


def test_short_and_long_lines_of_repeated_passages_go_whole(spark):
    texts, wanted = [], []
    for n, words in [(6, 10), (7, 8), (4, 15), (20, 3), (2, 30)] * 6:
        i = len(texts)
        passage = "\n".join(" ".join(f"p{i}l{line}w{w}" for w in range(words)) for line in range(n))
        texts += [f"start {i}\n{passage}\nend {i}", f"other start {i}\n\n{passage}\nother end {i}"]
        wanted += [texts[-2], f"other start {i}\n\nother end {i}"]
    rows = line_dedup.remove_repeated_chunks(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == wanted
    assert [r.removed_chunks for r in rows] == [0, 1] * 30


def test_line_dedup_of_odd_rows(spark):
    docs = documents(spark, [*ODD_TEXTS, LONG_LINE, f"x\n{LONG_LINE}", LONG_LINE])
    out = line_dedup.remove_repeated_chunks(docs)
    assert out.columns == [*docs.columns, "removed_chunks"]
    rows = [r.text for r in out.orderBy("doc_id").collect()]
    assert rows == [*ODD_TEXTS, LONG_LINE, "x", ""]
    assert line_dedup.remove_repeated_chunks(documents(spark, [])).count() == 0


def test_rows_with_one_id_and_text_are_one_document(spark):
    out = line_dedup.remove_repeated_chunks(documents(spark, [LONG_LINE] * 3, [5, 5, None])).collect()
    assert sorted((str(r.doc_id), r.text) for r in out) == [("5", ""), ("5", ""), ("None", LONG_LINE)]
