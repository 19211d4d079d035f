"""Chat formatting: conversations as text for training, with the parts that count towards the loss.

A ``Template`` states everything: the strings around a turn, the roles whose
text is learnt, and the turn order as a finite-state machine. ``render`` gives
one row per conversation with its segments in order; a segment is learnt or
not. Texts may contain the template's own control strings: they are escaped,
so a control string in the output always comes from the template, and ``parse``
gives back every turn exactly.

Turns are ordered by number (null first); turns of the same number by role and
text, so repeated rows are repeated turns. A null role or text counts as an
empty one. A conversation in the wrong order is formatted like any other;
``wrong_turn`` says where it left the order. A conversation is one row, so its
text must fit into memory. Other columns of the input are not read.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Which roles may come next, and the state that each leads to.
TURN_ORDER = {
    "start": {"system": "instructed", "user": "asked"},
    "instructed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked"},
}


@dataclass(frozen=True)
class Template:
    """A turn is ``opening``, role, ``after_role``, text, ``closing``.

    ``opening`` and ``closing`` begin with ``<|``, which no escaped text contains.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    learnt: tuple[str, ...] = ("assistant",)
    order: dict[str, dict[str, str]] = field(default_factory=lambda: TURN_ORDER)
    start: str = "start"

    def __post_init__(self):
        if not (self.opening.startswith("<|") and self.closing.startswith("<|") and self.after_role):
            raise ValueError("opening and closing must begin with <| and a role needs an end")


CHAT = Template()


def escape(text: Column) -> Column:
    """``text`` without ``<|``: a backslash goes between, one more where there are some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column, template: Template) -> Column:
    # A role ends at ``after_role``, so it must not contain it.
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit(template.after_role), F.lit("%0A")))


def _unescape_role(role: Column, template: Template) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit(template.after_role)), F.lit("%25"), F.lit("%"))


def _wrong_turn(turns: Column, template: Template) -> Column:
    """Run the state machine over the roles: the first turn (from 1) without a transition, or null."""
    moves = F.create_map(*[F.lit(x) for state, roles in template.order.items()
                           for role, after in roles.items() for x in (f"{state} {role}", after)])

    def move(now: Column, turn: Column) -> Column:
        after = F.try_element_at(moves, F.concat_ws(" ", now["state"], turn["role"]))
        return F.struct(F.when(now["state"].isNotNull(), after).alias("state"),
                        (now["passed"] + F.when(now["state"].isNotNull() & after.isNotNull(), 1).otherwise(0))
                        .alias("passed"))

    begin = F.struct(F.lit(template.start).alias("state"), F.lit(0).alias("passed"))
    return F.aggregate(turns, begin, move, lambda end: F.when(end["state"].isNull(), end["passed"] + 1))


def render(chats: DataFrame, template: Template = CHAT, key: str = "conv_id", turn: str = "turn",
           role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``key``, ``segments`` (text, learnt), ``wrong_turn``."""
    rows = chats.select(F.col(key), F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                                             F.coalesce(text, F.lit("")).alias("text")).alias("_turn"))
    turns = rows.groupBy(key).agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))

    def segments(one: Column) -> Column:
        head = F.concat(F.lit(template.opening), _escape_role(one["role"], template), F.lit(template.after_role))
        parts = ((head, F.lit(False)), (escape(one["text"]), one["role"].isin(*template.learnt)),
                 (F.lit(template.closing), F.lit(False)))
        return F.array(*[F.struct(part.alias("text"), learnt.alias("learnt")) for part, learnt in parts])

    return turns.select(key, F.flatten(F.transform("_turns", segments)).alias("segments"),
                        _wrong_turn(F.col("_turns"), template).alias("wrong_turn"))


def formatted(segments: Column) -> Column:
    """The whole text of a conversation."""
    return F.array_join(segments["text"], "")


def parse(text: Column, template: Template = CHAT) -> Column:
    """The turns (role, text) of a formatted conversation."""
    parts = F.split(text, re.escape(template.closing))
    parts = F.slice(parts, 1, F.size(parts) - 1)  # nothing follows the last closing

    def turn(part: Column) -> Column:
        role = F.substring_index(part, template.after_role, 1)
        body = F.substring(part, F.length(role) + len(template.after_role) + 1, F.length(part))
        return F.struct(
            _unescape_role(F.substring(role, F.lit(len(template.opening) + 1), F.length(role)), template).alias("role"),
            unescape(body).alias("text"))

    return F.transform(parts, turn)


def learnt_text(segments: Column) -> Column:
    """All text that counts towards the loss, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learnt"]), lambda s: unescape(s["text"])), "")


def digests(chats: DataFrame, template: Template = CHAT) -> DataFrame:
    """Proof of a faithful output: digests of the turns and of the learnt text, read back from it."""
    chat = render(chats, template).select("conv_id", "segments", "wrong_turn", formatted(F.col("segments")).alias("whole"))
    chat = chat.select("*", parse(F.col("whole"), template).alias("turns"), learnt_text(F.col("segments")).alias("learnt"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chat.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       F.length("whole").cast("long").alias("formatted_chars"), "wrong_turn")
