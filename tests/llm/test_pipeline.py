"""The corpus pipeline over small made-up documents, odd rows among them."""

import random

import corpus_pipeline

from .rows import ODD_TEXTS, documents


def _words(seed, n=80):
    rng = random.Random(seed)
    return [rng.choice(["river", "stone", "table", "green", "seven", "window", "garden", "paper"]) + str(rng.randrange(90)) for _ in range(n)]


def test_one_row_of_each_group_stays(spark):
    text = " ".join(_words(1))
    docs = documents(spark, [text] * 5 + [" ".join(_words(2))] * 2 + ["", None], [7, 3, 3, None, 9, None, None, 4, 5])
    out = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert out.columns == docs.columns
    kept = [(r.doc_id, r.text) for r in out.collect()]
    assert sorted(kept, key=str) == sorted([(3, text), (None, " ".join(_words(2))), (4, "")], key=str)


def test_edited_copies_leave_no_scraps(spark):
    """Made up: copies of 60 lines, in each of which other lines were changed."""
    lines = [" ".join(_words(i, 12)) for i in range(60)]
    changed = [[f"edited {n}" if random.Random(n).random() < 0.05 else line for line in lines] for n in range(20)]
    own = "\n".join(" ".join(_words(100 + i, 12)) for i in range(10))
    # The last has as many lines of the first as lines of its own.
    texts = ["\n".join(lines), *["\n".join(c) for c in changed], own + "\n" + "\n".join(lines[:10])]
    docs = documents(spark, texts).withColumnRenamed("c", "removed_chunks")
    left = {r.doc_id: r for r in corpus_pipeline.without_repeated_passages(spark, docs, "").collect()}
    assert set(left) == {0, 21}
    assert left[0].text == texts[0] and left[0].removed_chunks == 1
    assert left[21].text.startswith(own) and len(left[21].text) < len(own) + 100


def test_every_stage_keeps_columns_and_takes_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS).withColumnRenamed("key", "found")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for rows in (docs, docs.limit(0)):
            out = stage(spark, rows, "")
            assert out.dtypes == docs.dtypes, name
            assert out.count() <= rows.count()
            assert {r.found for r in out.select("found").collect()} <= {"y"}


def test_documents_end_up_packed_once(spark, scratch):
    texts = [" ".join(_words(i)) for i in range(40)]
    # The last three: a copy, a text without letters, and a made-up key.
    docs = documents(spark, [*texts, texts[0], "12 34", f"{texts[1][:200]} api_key = Zx81Kq02Lm55"])
    docs.write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    sizes = {r.doc_id: r.doc_tokens for r in pieces}
    assert set(sizes) == {*range(40), 42}
    assert all(sum(p.length for p in pieces if p.doc_id == d) == n for d, n in sizes.items())
