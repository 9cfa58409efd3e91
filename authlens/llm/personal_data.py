"""Personal data in texts, and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by patterns.  Other words
may point to such an entity just as surely: a name that stands beside one address wherever
it is written.  How much a word reveals of an entity is measured over the whole corpus, as
the share of the entity's information that the word carries:

    log2(p(word and entity) / (p(word) p(entity))) / log2(1 / p(entity))

It is 1 for a word that only occurs with the entity, 0 for one that occurs independently
of it.  Words above a threshold are personal data too, in every document.

All work is done by Spark's own functions, without Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.llm.tables import stored

# Possessive repeats and look-behinds keep each pattern linear in the length of the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    # The longest run of digits, each after one space or hyphen at most, with 13 to 19 of them.
    "card": r"[0-9](?<![0-9][0-9])(?<![0-9][\x20-][0-9])(?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WORD = r"[\p{L}\p{N}]+"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
# Characters on either side of an entity that count as its surroundings.
REACH = 80


# The next functions write SQL, as Spark reads one long expression much faster than it
# takes the same in a thousand calls.


def let(name: str, value: str, use: str) -> str:
    """``use`` with ``name`` standing for ``value``, which is worked out once."""
    return f"transform(array({value}), {name} -> {use})[0]"


def running(numbers: str, combine: str) -> str:
    """Each element of an array combined with all before it, from 0; ``combine``: of a and b.

    Blocks of about the square root of the length are combined first, so that a million
    elements take some hundred million steps instead of half a trillion.
    """
    every = lambda part: f"aggregate({part}, 0, (a, b) -> {combine})"
    blocks = f"transform(sequence(0, cast(size(x) div step AS int)), at -> {every('slice(x, at * step + 1, step)')})"
    before = f"transform(blocks, (_, at) -> {every('slice(blocks, 1, at)')})"
    near = every("slice(x, i - i % step + 1, i % step + 1)")
    each = f"transform(x, (_, i) -> aggregate(array(done[cast(i div step AS int)]), {near}, (a, b) -> {combine}))"
    return let("x", numbers, let("step", "cast(greatest(1, ceil(sqrt(size(x)))) AS int)", let("blocks", blocks, let("done", before, each))))


def matches(text: str, pattern: str, reach: int = 0) -> str:
    """All matches from left to right: ``start``, ``end`` (code points, end exclusive),
    ``value`` and, with ``reach``, the whole words within so many characters as ``near``.
    Null where there is no match."""
    side = lambda gap, end, cut: f"if(length({gap}) <= {reach}, {gap}, regexp_replace({end}({gap}, {reach}), r'{cut}', ''))"
    near = f", concat_ws(' ', {side('gaps[i]', 'right', r'\A' + WORD)}, {side('gaps[i + 1]', 'left', WORD + r'\z')}) AS near"
    found = f"struct(ends[i] - length(v) AS start, ends[i] AS end, v AS value{near if reach else ''})"
    ends = running("transform(found, (v, i) -> length(v) + length(gaps[i]))", "a + b")
    placed = let("gaps", f"split({text}, r'{pattern}', -1)", let("ends", ends, f"transform(found, (v, i) -> {found})"))
    # Texts without a match don't pay for their gaps.
    return let("found", f"regexp_extract_all({text}, r'{pattern}', 0)", f"if(size(found) > 0, {placed}, null)")


# Plain text that every match of a kind holds: texts without it need no search.
HOLDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}


# Whether a match is one: numbers must have the right size or sum.
DIGITS = "regexp_replace(m.value, '[^0-9]', '')"
VALID = {
    "email": "true",
    "ip": rf"m.value RLIKE r'\A{BYTE}(?:\.{BYTE}){{3}}\z'",
    "card": f"luhn_check({DIGITS})",
    "phone": f"length({DIGITS}) BETWEEN 9 AND 15",
}


def entities(text: str) -> Column:
    """Personal data that the patterns find: array of ``kind, start, end, value, near``, by
    kind, then start.  A null text holds none."""

    def of(kind: str) -> str:
        value = "lower(m.value)" if kind == "email" else "regexp_replace(m.value, '[^0-9.]', '')"
        valid = f"filter({matches(text, PATTERNS[kind], REACH)}, m -> {VALID[kind]})"
        valid = f"if(contains({text}, '{HOLDS[kind]}'), {valid}, null)"
        return f"transform({valid}, m -> struct('{kind}' AS kind, m.start, m.end, {value} AS value, m.near))"

    none = "cast(array() AS array<struct<kind:string,start:int,end:int,value:string,near:string>>)"
    return F.expr("concat({})".format(", ".join(f"coalesce({of(kind)}, {none})" for kind in PATTERNS)))


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))


def revealing_words(rows: DataFrame, threshold: float, contexts: int) -> DataFrame:
    """Words that reveal an entity: ``word``, ``disclosure`` (its highest, at most 1).

    ``rows`` has ``row``, ``text`` and ``entities``.  A word counts once it stands near the
    entity in at least ``contexts`` different surroundings, so that copies of one text
    prove nothing.  Shares are shares of documents.
    """
    total = F.lit(rows.count())
    mentions = rows.select("row", F.explode("entities").alias("e")).select(
        "row", F.concat_ws(":", "e.kind", "e.value").alias("entity"), "e.near", F.xxhash64("e.near").alias("context")
    )
    often = (
        mentions.groupBy("entity", "context").agg(F.lit(1).alias("one"))
        .groupBy("entity").agg(F.count("*").alias("n")).where(F.col("n") >= contexts).select("entity")
    )
    known = stored(mentions.join(often, "entity", "left_semi"), "repeated_entities")
    holding = known.groupBy("entity", "row").agg(F.lit(1).alias("one")).groupBy("entity").agg(F.count("*").alias("with_entity"))
    together = (
        known.select("row", "entity", "context", F.explode(_words(F.col("near"))).alias("word"))
        .groupBy("word", "entity", "row").agg(F.min("context").alias("context"))
        .groupBy("word", "entity", "context").agg(F.count("*").alias("n"))
        .groupBy("word", "entity").agg(F.sum("n").alias("both"), F.count("*").alias("contexts"))
        .where(F.col("contexts") >= contexts)
    )
    together = together.join(holding, "entity")
    # Every word is counted first: of the most frequent ones, nearly all stand near some entity of a large corpus.
    with_word = rows.select(F.explode(_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("with_word"))
    share = F.log2(total * F.col("both") / (F.col("with_word") * F.col("with_entity")))
    disclosure = F.try_divide(share, F.log2(total / F.col("with_entity")))
    return (
        together.join(with_word, "word").groupBy("word").agg(F.max(disclosure).alias("disclosure"))
        .where(F.col("disclosure") >= threshold)
    )


def find(
    docs: DataFrame, threshold: float = 0.8, contexts: int = 3, text: str = "text", broadcast_rows: int = 200_000,
) -> DataFrame:
    """All columns of ``docs`` in a struct ``doc``, and ``entities`` and ``terms``.

    ``entities``: what the patterns find, by kind and start.  ``terms``: the other words
    that reveal one (``start, end, word, disclosure``), by start; those inside an entity are
    left out.  One row per input row, repeated and null ids included; null and empty texts
    have neither.  Up to ``broadcast_rows`` revealing words are sent to every executor; more
    are joined by a shuffle.
    """
    own = F.struct("*").alias("doc")
    rows = docs.select(own, F.monotonically_increasing_id().alias("row"))
    rows = stored(rows.withColumn("entities", entities(f"doc.`{text}`")), "documents_with_entities")
    texts = rows.select("row", "entities", F.col(f"doc.`{text}`").alias("text"))
    words = stored(revealing_words(texts, threshold, contexts), "revealing_words")
    n_words = words.count()
    if n_words <= broadcast_rows:
        words = F.broadcast(words)
    # Only the texts that hold such a word are cut into places; few of them leave the others where they are.
    def few(rows: DataFrame) -> DataFrame:
        return F.broadcast(rows) if rows.count() <= broadcast_rows else rows

    holding = texts.select("row", F.explode(_words(F.col("text"))).alias("word")).join(words, "word", "left_semi").select("row").distinct()
    hits = (
        texts.join(few(stored(holding, "texts_with_words")), "row", "left_semi").select("row", "entities", F.explode(F.expr(matches("text", WORD))).alias("m"))
        .withColumn("word", F.lower("m.value")).join(words, "word")
        .where(~F.exists("entities", lambda e: (e["start"] < F.col("m.end")) & (F.col("m.start") < e["end"])))
        .select("row", F.struct("m.start", "m.end", "word", "disclosure").alias("term"))
    )
    hits = stored(hits, "places_of_words")
    terms = hits.groupBy("row").agg(F.array_sort(F.collect_list("term")).alias("terms"))
    if hits.count() <= broadcast_rows:
        terms = F.broadcast(terms)
    empty = F.array().cast("array<struct<start:int,end:int,word:string,disclosure:double>>")
    return rows.join(terms, "row", "left").select("doc", "entities", F.coalesce("terms", empty).alias("terms"))


def _without(text: str, spans: str, step: int = 64) -> str:
    """The text with each sorted span replaced by its ``put``; spans may overlap.

    What stays is cut from one stretch of text for each 64 spans, so that time doesn't grow
    with the length of the text times its spans.
    """
    kept = """concat(
        transform(s, (x, i) -> struct(if(i = 0, 0, ends[i - 1]) AS start, greatest(x.start, if(i = 0, 0, ends[i - 1])) AS end)),
        array(struct(ends[size(ends) - 1] AS start, length({text}) AS end)))""".format(text=text)
    part = f"substring({text}, kept[at].start + 1, element_at(group, -1).end - kept[at].start)"
    cut = "transform(group, g -> substring(part, g.start - group[0].start + 1, g.end - g.start))"
    texts = f"flatten(transform(sequence(0, size(kept) - 1, {step}), at -> {let('group', f'slice(kept, at + 1, {step})', let('part', part, cut))}))"
    joined = f"array_join(transform({texts}, (t, i) -> if(i < size(s), concat(t, s[i].put), t)), '')"
    ends = running("transform(s, x -> x.end)", "greatest(a, b)")
    return let("s", spans, f"if(size(s) > 0, {let('ends', ends, let('kept', kept, joined))}, {text})")


def sanitise(
    docs: DataFrame, threshold: float = 0.8, remove_at: float = 0.95, contexts: int = 3, text: str = "text"
) -> DataFrame:
    """``docs`` with personal data replaced by its kind, such as ``[email]``.

    Of the words that reveal an entity, those that carry at least ``remove_at`` of its
    information are removed; the others become ``[number]`` or ``[word]``.  Where entities
    overlap, nothing of either stays.  Null texts stay null.
    """
    general = rf"CASE WHEN t.disclosure >= {remove_at} THEN '' WHEN t.word RLIKE r'\A\p{{N}}+\z' THEN '[number]' ELSE '[word]' END"
    spans = f"""array_sort(concat(
        transform(entities, e -> struct(e.start, e.end, concat('[', e.kind, ']') AS put)),
        transform(terms, t -> struct(t.start, t.end, {general} AS put))))"""
    clean = F.expr(_without(f"doc.`{text}`", spans))
    found = find(docs, threshold, contexts, text)
    return found.select(*[clean.alias(c) if c == text else F.col(f"doc.`{c}`") for c in docs.columns])


def span_digests(docs: DataFrame, threshold: float = 0.8, contexts: int = 3) -> DataFrame:
    """Per document: how many entities of each kind, a digest of their places, and the
    places of all personal data as ``kind:start:end``, words that reveal it last."""
    found = find(docs, threshold, contexts)
    joined = lambda places: F.array_join(places, ",")
    place = lambda kind, x: F.concat_ws(":", kind, x["start"], x["end"])
    base = F.transform("entities", lambda e: place(e["kind"], e))
    terms = F.transform("terms", lambda t: place(F.lit("term"), t))
    count = lambda kind: F.size(F.filter("entities", lambda e: e["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc.doc_id", *map(count, PATTERNS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.concat(base, terms)).alias("spans")
    )
