"""Chat records of different layouts as one training format, in SQL functions only.

Which nested fields of a record hold a value is hashed into a fingerprint; the
fingerprint selects a ``Layout``, which says where roles and texts are.  The turns are
then written with ``<|im_start|>`` and ``<|im_end|>`` marks and a mask of the
assistants' texts, and can be read back from that output alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"


@dataclass(frozen=True)
class Layout:
    """Where the turns of a record are.

    Either ``items`` names an array of structs with the fields ``role`` and ``text``, or
    ``turns`` lists (role, fields): the fields that hold a value become one turn, joined by
    an empty line.  Fields in ``optional`` may be null in a record of this layout.
    """

    name: str
    items: str = ""
    role: str = ""
    text: str = ""
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    optional: tuple[str, ...] = ()
    roles: tuple[tuple[str, str], ...] = ()

    @property
    def paths(self) -> tuple[str, ...]:
        if self.items:
            return (f"{self.items}[].{self.role}", f"{self.items}[].{self.text}")
        return tuple(f for _, fields in self.turns for f in fields)

    def path_sets(self) -> list[tuple[str, ...]]:
        """Every set of fields that a record of this layout may fill, sorted."""
        fixed = [p for p in self.paths if p not in self.optional]
        some = chain.from_iterable(combinations(self.optional, n) for n in range(len(self.optional) + 1))
        return [tuple(sorted({*fixed, *more})) for more in some]


LAYOUTS = (
    Layout("messages", items="messages", role="role", text="content"),
    Layout(
        "speakers", items="conversations", role="from", text="value",
        roles=(("human", "user"), ("gpt", "assistant")),
    ),
    Layout(
        "instruction", optional=("system", "input"),
        turns=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))),
    ),
    Layout("completion", turns=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("response", turns=(("user", ("prompt",)), ("assistant", ("response",)))),
)


def _field(df: DataFrame, path: str) -> Column | None:
    """Null where the record has no value at the path; None if the table lacks it."""
    top, _, inner = path.partition("[].")
    if top not in df.columns:
        return None
    kind = df.schema[top].dataType
    if not inner:
        return df[f"`{top}`"] if isinstance(kind, T.StringType) else None
    if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType) and inner in kind.elementType.names:
        return df[f"`{top}`"]
    return None


def _hash(paths: Column) -> Column:
    return F.xxhash64(F.array_join(paths, "\n"))


def schema_fingerprint(df: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Hash of the sorted field paths that hold a value; fields that no layout names,
    such as ids and metadata, don't count."""
    known = sorted({p for layout in layouts for p in layout.paths})
    there = [F.when(c.isNotNull(), F.lit(p)) for p in known if (c := _field(df, p)) is not None]
    return _hash(F.array_compact(F.array(*there)) if there else F.array().cast("array<string>"))


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _turns(df: DataFrame, layout: Layout) -> Column:
    if layout.items:
        names = F.create_map(*(F.lit(x) for pair in layout.roles for x in pair)) if layout.roles else None

        def one(item: Column) -> Column:
            role = item[layout.role].cast("string")
            return _turn(F.coalesce(names[role], role) if names is not None else role, item[layout.text].cast("string"))

        return F.transform(df[f"`{layout.items}`"], one)
    turns = []
    for role, fields in layout.turns:
        there = [c for f in fields if (c := _field(df, f)) is not None]
        if there:
            turns.append(F.when(F.coalesce(*there).isNotNull(), _turn(F.lit(role), F.concat_ws("\n\n", *there))))
    return F.array_compact(F.array(*turns))


def canonical_turns(df: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``df`` with ``layout`` (a layout's name) and ``turns`` (array of role and text).

    Null roles and texts become empty.  Both columns are null where no layout has the
    record's fingerprint.  Columns of these names in ``df`` are replaced.
    """
    fingerprint, name, turns = schema_fingerprint(df, layouts), F.lit(None).cast("string"), None
    for layout in layouts:
        if any(_field(df, p) is None for p in layout.paths if p not in layout.optional):
            continue
        fits = F.lit(False)
        for paths in layout.path_sets():
            fits = fits | (fingerprint == _hash(F.array(*map(F.lit, paths))))
        name = F.when(fits, layout.name).otherwise(name)
        turns = F.when(fits, _turns(df, layout)).otherwise(turns)
    none = F.lit(None).cast("array<struct<role:string,text:string>>")
    return df.withColumns({"layout": name, "turns": none if turns is None else turns})


def gather_messages(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One record with a ``messages`` array from rows that hold one turn each.

    Turns stand by number, null first; of equal numbers by role and text.  Repeated rows
    are repeated turns.
    """
    one = F.struct(rows[turn].alias("turn"), rows[role].alias("role"), rows[text].alias("content"))
    return rows.groupBy(rows[key]).agg(F.sort_array(F.collect_list(one)).alias("messages"))


def escape(text: Column) -> Column:
    """Text in which no control string can stand; ``unescape`` restores it."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\s")), F.lit("<|"), F.lit("<\\p"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\p"), F.lit("|")), F.lit("\\s"), F.lit("\\"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("\\n"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("\\n"), F.lit("\n")))


def format_chats(df: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """``df`` with ``formatted``, the marked-up conversation, and ``loss_mask``.

    The mask has one entry per turn: ``skip`` characters without loss, ``take`` characters
    under loss, ``rest`` characters without; they add up to the whole text.  Only texts of
    the role ``learn_from`` are under loss.  Needs ``turns``; null turns give nulls.
    """

    def written(t: Column) -> Column:
        return F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n"), escape(t["text"]), F.lit(f"{END}\n"))

    def mask(t: Column) -> Column:
        head = F.length(_escape_role(t["role"])) + len(START) + 1
        text = F.length(escape(t["text"]))
        learnt = t["role"] == learn_from
        return F.struct(
            head.alias("skip"), F.when(learnt, text).otherwise(0).alias("take"),
            (F.when(learnt, 0).otherwise(text) + len(END) + 1).alias("rest"),
        )

    return df.withColumns({
        "formatted": F.array_join(F.transform("turns", written), ""),
        "loss_mask": F.transform("turns", mask),
    })


def read_chats(formatted: DataFrame) -> DataFrame:
    """Turns and learnt texts, read from ``formatted`` and ``loss_mask`` only.

    Adds ``turns`` (array of role and text) and ``learnt``, the unescaped texts under the
    mask, one for each turn, empty where nothing is under loss.
    """
    pieces = F.split("formatted", START.replace("|", "\\|"))
    pieces = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substring_index(F.substr(piece, F.length(role) + 2), END, 1)
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    def learnt(piece: Column, run: Column) -> Column:
        return unescape(F.substr(piece, run["skip"] - len(START) + 1, run["take"]))

    return formatted.withColumns({
        "turns": F.transform(pieces, turn), "learnt": F.zip_with(pieces, "loss_mask", learnt)
    })


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format conversations given as one row per turn, and digest what the output says.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of each turn, each
    followed by a line feed), ``loss_chars`` and ``loss_sha256`` (the text under the loss
    mask) and ``formatted_chars``.
    """
    records = gather_messages(rows)
    back = read_chats(format_chats(canonical_turns(records)).select("conv_id", "formatted", "loss_mask"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join("learnt", "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
