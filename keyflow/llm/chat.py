"""Chat transcripts as training text, with a loss flag on every segment.

A template says how a turn is marked and which roles are trained on. A state
machine over the roles tells whether a conversation's turns come in a valid
order. Control strings inside texts are escaped and can be restored exactly.
Everything runs in DataFrame functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import saved


class Template(NamedTuple):
    """How turns are written.

    `{role}` in `open` is replaced by the turn's role. `escapes` are applied in
    order inside roles and texts and undone in reverse order; after them
    neither `open` nor `close` can occur there. `follows` lists, by role, the
    roles a turn may follow; the empty string stands for the start.
    """

    open: str
    close: str
    escapes: list[tuple[str, str]]
    trained: list[str]
    follows: dict[str, list[str]]
    ends: list[str]


CHAT = Template(
    open="<|{role}|>\n",
    close="<|end|>\n",
    escapes=[("&", "&amp;"), ("<|", "&lt;|"), ("|>", "|&gt;")],
    trained=["assistant"],
    follows={"system": [""], "user": ["", "system", "assistant"], "assistant": ["user"]},
    ends=["assistant"],
)


def escaped(text: Column, template: Template = CHAT) -> Column:
    """`text` without control strings; null as an empty text."""
    text = F.coalesce(text, F.lit(""))
    for plain, written in template.escapes:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def restored(text: Column, template: Template = CHAT) -> Column:
    """The text that `escaped` was given."""
    for plain, written in reversed(template.escapes):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def format_turns(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Format conversations given by turn (conv_id, turn, role, text), one row per turn.

    Columns: conv_id, position (from 0, by turn, role and text, nulls first),
    segments (text and loss, in order: opening mark, content, closing mark)
    and in_order, whether the role may stand where it does. Joining all
    segment texts by position gives the training text. All turns are written,
    also those out of order and those with unknown or null roles (a null role
    is written as an empty one); repeated rows are turns of their own.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    role, before = F.coalesce("role", F.lit("")), F.coalesce(F.lag(F.coalesce("role", F.lit(""))).over(order), F.lit(""))
    allowed = F.lit(False)
    for name, earlier in template.follows.items():
        first = F.row_number().over(order) == 1
        after = before.isin([e for e in earlier if e]) & ~first
        allowed = allowed | ((role == name) & (after | first if "" in earlier else after))
    last = F.lead(F.lit(1)).over(order).isNull()
    head, tail = template.open.split("{role}")
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return turns.select(
        F.col("conv_id").cast("long"),
        (F.row_number().over(order) - 1).alias("position"),
        F.array(
            segment(F.concat(F.lit(head), escaped(role, template), F.lit(tail)), F.lit(False)),
            segment(escaped(F.col("text"), template), role.isin(template.trained)),
            segment(F.lit(template.close), F.lit(False)),
        ).alias("segments"),
        (allowed & (~last | role.isin(template.ends))).alias("in_order"),
    )


def parse_turns(formatted: DataFrame, template: Template = CHAT) -> DataFrame:
    """Read formatted turns back: their columns, with role, text and loss in place of the segments."""
    head, tail = template.open.split("{role}")
    mark = F.col("segments")[0]["text"]
    role = F.substring(mark, F.lit(len(head) + 1), F.char_length(mark) - len(head) - len(tail))
    return formatted.select(
        "conv_id",
        "position",
        "in_order",
        restored(role, template).alias("role"),
        restored(F.col("segments")[1]["text"], template).alias("text"),
        F.col("segments")[1]["loss"].alias("loss"),
        F.aggregate("segments", F.lit(0).cast("long"), lambda n, s: n + F.char_length(s["text"])).alias("chars"),
    )


def conversation_digests(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Format conversations, write them, and digest what the written table holds.

    Per conversation: conv_id, n_turns, turns_sha256 (over role and text, a
    line end behind each), loss_chars and loss_sha256 (over all text trained
    on), formatted_chars and in_order. A digest needs a conversation's text in
    one row, so a single conversation must fit in a task's memory.
    """
    read = parse_turns(saved(format_turns(turns, template), "chat"), template)
    turn = F.struct("position", "role", "text", "loss")
    whole = read.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.sum("chars").alias("formatted_chars"),
        F.min("in_order").alias("in_order"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: t["text"]), "")
    return whole.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars",
        "in_order",
    )
