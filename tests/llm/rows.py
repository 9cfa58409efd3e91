"""Small odd documents, made up for the tests."""

DOCS = "doc_id long, text string, lang string, source string, n_chars int, __text string, key string, c int"


def documents(spark, texts, ids=None):
    """One document per text, with extra columns whose names operators also use."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en", "web" if n % 3 else None, None, "x", "y", 1) for n, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, DOCS)


ODD_TEXTS = [None, "", " ", "\n\n", "one", "ÀB ß 漢字 👩‍👩‍👧", "a\x00b", "x" * 300_000, "word " * 60_000, "same text twice here", "same text twice here"]
