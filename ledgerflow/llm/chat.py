"""Chat records of many layouts, formatted as marked turns with a loss mask.

Data sets name and nest their fields in different ways.  A record's layout is known
by the hashes of its nested field paths, whatever the values.  They select a
declarative mapping that says where the turns are: the one with most fields of those
that the record has, whatever further fields it has.  A new layout is a new entry in
a table.

All of it is Spark SQL expressions over VARIANT records.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    ``fields`` are the nested field paths it is known by, such as ``data.messages[].role``,
    with [] after an array.  Turns are either the elements of ``turns``, with their role and text fields, or one
    turn for each (role, fields) of ``parts``, whose texts are joined by a blank line.
    """

    name: str
    fields: tuple[str, ...]
    turns: str | None = None
    role: str = "role"
    text: str = "content"
    roles: dict[str, str] = field(default_factory=dict, hash=False)
    parts: tuple[tuple[str, tuple[str, ...]], ...] = ()


LAYOUTS = [
    Layout("messages", ("messages[].content", "messages[].role"), turns="messages"),
    Layout("from_value", ("conversations[].from", "conversations[].value"), turns="conversations",
           role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
    Layout("nested_messages", ("data.messages[].content", "data.messages[].role"), turns="data.messages"),
    Layout("prompt_response", ("prompt", "response"),
           parts=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("prompt_completion", ("completion", "prompt"),
           parts=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("instruction", ("instruction", "output"),
           parts=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout("instruction_input", ("input", "instruction", "output"),
           parts=(("user", ("instruction", "input")), ("assistant", ("output",)))),
]


#: Levels of further nesting that may lie inside a field.
DEPTH = 6


def _path_hashes(record: Column, container: str) -> Column:
    """Hashes of the field paths right inside a container: the record (''), an object or an array's elements."""
    own = F.try_variant_get(record, f"$.{container.removesuffix('[]')}", "variant") if container else record
    head, schema = "ARRAY<OBJECT<" if container.endswith("[]") else "OBJECT<", F.schema_of_variant(own)
    fields = F.when(F.startswith(schema, F.lit(head)), F.substr(schema, F.lit(len(head) + 1)))
    for _ in range(DEPTH):
        fields = F.regexp_replace(fields, "<[^<>]*>", "")
    prefix = F.lit(f"{container}." if container else "")
    return F.coalesce(F.transform(F.split(fields, ", "), lambda f: F.xxhash64(F.concat(
        prefix, F.substring_index(f, ":", 1)))), F.array().cast("array<long>"))


def layout_fingerprint(record: Column, layouts: list[Layout]) -> Column:
    """Hashes of the field paths of a VARIANT record, as far as the layouts look."""
    containers = sorted({path.rpartition(".")[0] for layout in layouts for path in layout.fields})
    return F.concat(*[_path_hashes(record, c) for c in containers])


def _turns(record: Column, layout: Layout) -> Column:
    def turn(role: Column, text: Column) -> Column:
        return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))

    def named(role: Column) -> Column:
        for old, new in layout.roles.items():
            role = F.when(role == old, new).otherwise(role)
        return role

    if layout.turns:
        kind = f"array<struct<`{layout.role}`: string, `{layout.text}`: string>>"
        return F.transform(F.variant_get(record, f"$.{layout.turns}", kind),
                           lambda t: turn(named(t[layout.role]), t[layout.text]))
    return F.array(*[
        turn(F.lit(role), F.array_join(F.filter(F.array(*[
            F.variant_get(record, f"$.{name}", "string") for name in names]), lambda x: x != ""), "\n\n"))
        for role, names in layout.parts])


def canonical_turns(record: Column, layouts: list[Layout] = LAYOUTS) -> Column:
    """The record's (role, text) turns, or null if no mapping knows its fields."""
    found, turns = layout_fingerprint(record, layouts), F.lit(None)
    for layout in sorted(layouts, key=lambda x: len(x.fields)):
        known = F.size(F.array_except(F.array(*[F.xxhash64(F.lit(f)) for f in layout.fields]), found)) == 0
        turns = F.when(known, _turns(record, layout)).otherwise(turns)
    return turns


def _escaped(text: Column) -> Column:
    """Text in which no control string can begin: a backslash parts its first two characters."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(records: DataFrame, record: str = "record", into: str = "segments",
                 layouts: list[Layout] = LAYOUTS) -> DataFrame:
    """The records with their formatted text, in segments of (text, loss).

    The segments' texts, joined, are the training text; ``loss`` marks what a model
    learns to say, the assistant's texts.  The column ``into`` is added or replaced.
    Null roles and texts are empty.  A record of unknown layout has null segments,
    and one without turns has none.
    """
    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(turn: Column) -> Column:
        role = F.replace(F.replace(turn["role"], F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
        return F.array(segment(F.concat(F.lit(START), _escaped(role), F.lit("\n")), F.lit(False)),
                       segment(_escaped(turn["text"]), turn["role"] == "assistant"),
                       segment(F.lit(END), F.lit(False)))

    return records.withColumn(into, F.flatten(F.transform(canonical_turns(F.col(record), layouts), segments)))


def formatted_text(segments: Column) -> Column:
    """The whole training text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """All text under the loss mask as it was before formatting, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: _unescaped(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted text, exactly as they were given."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        size = F.length(part) - F.length(role) - 1 - len(END)
        text = F.substring(part, F.length(role) + 2, size)
        plain = F.replace(F.replace(_unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        return F.struct(plain.alias("role"), _unescaped(text).alias("text"))

    parts = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def conversation_records(rows: DataFrame) -> DataFrame:
    """(conv_id, record): the rows of each conversation, by turn, as one record of messages.

    Rows with equal turns are ordered by role, then text.
    """
    message = F.struct(F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("content"))
    messages = F.sort_array(F.collect_list(F.struct("turn", message.alias("message"))))
    return rows.groupBy("conv_id").agg(messages.alias("messages")).select(
        "conv_id", F.to_variant_object(F.struct(
            F.transform("messages", lambda m: m["message"]).alias("messages"))).alias("record"))
