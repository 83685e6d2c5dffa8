"""Chat formatting: conversations of any known layout become turns, and turns become text.

The layout of a table is recognised by its schema fingerprint, a hash of those nested field paths
that the known layouts use. The fingerprint selects a declarative mapping, one SQL expression,
that lists a conversation's turns. All work is done by built-in column expressions.

In the formatted text a turn is ``<|turn|>role<|text|>text<|end|>``. Control strings inside roles
and texts get a backslash after their first character, and backslashes are doubled, so a text can
never end its own turn and the original can be read back exactly.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# What follows the first character of a control string: this template's marks and other common ones.
CONTROL = r"([<\[])(?=\||/?s>|/?INST\]|<SYS>>|</SYS>>)"


@dataclass(frozen=True)
class Layout:
    """Field paths that make up a layout, and the array of (turn, role, text) they give per row."""

    paths: tuple[str, ...]
    turns: str


def _pair(user: str, assistant: str) -> str:
    return (f"array(struct(0L AS turn, 'user' AS role, {user} AS text), "
            f"struct(1L AS turn, 'assistant' AS role, {assistant} AS text))")


def _list(field: str, role: str, text: str) -> str:
    return f"transform({field}, (m, i) -> struct(CAST(i AS BIGINT) AS turn, {role} AS role, CAST(m.{text} AS STRING) AS text))"


LAYOUTS = [
    Layout(("role", "text", "turn"), "array(struct(CAST(turn AS BIGINT) AS turn, role AS role, text AS text))"),
    Layout(("messages[].content", "messages[].role"), _list("messages", "m.role", "content")),
    Layout(("conversations[].from", "conversations[].value"),
           _list("conversations", "CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END", "value")),
    Layout(("prompt", "response"), _pair("prompt", "response")),
    Layout(("completion", "prompt"), _pair("prompt", "completion")),
    Layout(("instruction", "output"), _pair("instruction", "output")),
    Layout(("input", "instruction", "output"),
           _pair("concat_ws('\\n\\n', instruction, nullif(input, ''))", "output")),
]


def field_paths(kind: T.DataType, path: str = "") -> list[str]:
    """Paths of all leaf fields; ``[]`` stands for the elements of an array."""
    if isinstance(kind, T.StructType):
        return [p for f in kind for p in field_paths(f.dataType, f"{path}.{f.name}" if path else f.name)]
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, path + "[]")
    return [path]


def fingerprint(paths) -> str:
    """Hash of a set of field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()


def canonical_turns(table: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(``id_col``, turn, role, text) of every turn of a table in any known layout.

    Other columns are ignored; where their names belong to other layouts, the largest complete
    layout counts. Null roles and texts are empty; a null list of messages has no turns. Raises
    ValueError for an unknown layout.
    """
    used = {p for layout in LAYOUTS for p in layout.paths}
    present = used.intersection(field_paths(table.schema))
    layouts = {fingerprint(layout.paths): layout for layout in LAYOUTS}
    layout = layouts.get(fingerprint(present)) or max(
        (x for x in LAYOUTS if present.issuperset(x.paths)), key=lambda x: len(x.paths), default=None)
    if layout is None:
        raise ValueError(f"no layout consists of these fields: {sorted(present)}")
    turns = table.select(F.col(id_col), F.explode(F.expr(layout.turns)).alias("m"))
    empty = F.lit("")
    return turns.select(id_col, "m.turn", F.coalesce("m.role", empty).alias("role"), F.coalesce("m.text", empty).alias("text"))


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def format_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: ``id_col``, ``formatted`` and ``segments``.

    ``segments`` are the consecutive parts of ``formatted``, each with ``loss``: whether a model is
    trained on it, which holds for the texts of assistant turns. Turns with the same number follow
    each other by role and text; repeated rows are repeated turns; rows without an id form one
    conversation.
    """
    turn = F.struct("turn", "role", "text")
    grouped = turns.groupBy(id_col).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    parts = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(TURN), escaped(t.role), F.lit(TEXT)).alias("text"), F.lit(False).alias("loss")),
        F.struct(escaped(t.text).alias("text"), (t.role == "assistant").alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))))
    return grouped.select(id_col, parts.alias("segments")).withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    marked = F.slice(F.split(formatted, r"<\|end\|>"), 1, F.size(F.split(formatted, r"<\|end\|>")) - 1)
    return F.transform(marked, lambda part: F.struct(
        unescaped(F.substring_index(F.substring(part, len(TURN) + 1, 1 << 30), TEXT, 1)).alias("role"),
        unescaped(F.substring_index(part, TEXT, -1)).alias("text")))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescaped(s.text)), "")
