"""Chat conversations as training text, by a declarative template over a state machine of roles.

The template names each role's marks, whether its text is learned from, and which roles may follow.
The machine's state is the last role: it walks over a conversation's turns, reports the first turn
out of order, and emits text segments, each with a loss flag. Marks that occur inside texts are
escaped, so the formatted text can be read back. Everything here is DataFrame expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Role:
    """How turns of one role are written. A mark is one opening bracket, then other characters."""

    begin: str
    end: str
    learned: bool = False
    #: Roles that may speak next.
    then: tuple[str, ...] = ()


@dataclass(frozen=True)
class Template:
    """Roles with their marks, those that may begin and end a conversation, and marks for other roles.

    The turn of a role that the template doesn't know is written as `other`: begin, the role's name,
    `named`, the text, end. It is always out of order.
    """

    roles: dict[str, Role]
    first: tuple[str, ...]
    last: tuple[str, ...]
    other: Role = field(default=Role("[ROLE]", "[/ROLE]"))
    named: str = "[TEXT]"

    def __post_init__(self):
        marks = self.marks()
        if len(set(marks)) < len(marks) or any(not re.fullmatch(r"[\[<][^\[<\\]+", m) for m in marks):
            raise ValueError("marks must differ, begin with [ or <, and hold no further one and no backslash")
        if any(a != b and b.startswith(a) for a in marks for b in marks):
            raise ValueError("no mark may begin another")

    def marks(self) -> list[str]:
        """All control strings."""
        return [m for r in (*self.roles.values(), self.other) for m in (r.begin, r.end)] + [self.named]


INSTRUCTIONS = Template(
    roles={
        "system": Role("[SYS]", "[/SYS]", then=("user",)),
        "user": Role("[INST]", "[/INST]", then=("assistant",)),
        "assistant": Role("<s>", "</s>", learned=True, then=("user",)),
    },
    first=("system", "user"),
    last=("assistant",),
)


def _tails(template: Template) -> str:
    """A pattern for what follows the bracket of any mark."""
    return "|".join(re.escape(m[1:]) for m in template.marks())


def escaped(text: Column, template: Template = INSTRUCTIONS) -> Column:
    """`text` with a backslash put behind the bracket of every mark in it.

    A mark that has backslashes there already gets one more, so `unescaped` restores every text.
    """
    return F.regexp_replace(text, rf"([\[<])(\\*)(?={_tails(template)})", r"$1\\$2")


def unescaped(text: Column, template: Template = INSTRUCTIONS) -> Column:
    """The text that `escaped` was given."""
    return F.regexp_replace(text, rf"([\[<])\\(\\*)(?={_tails(template)})", "$1$2")


def _by_role(role: Column, template: Template, value, other: Column) -> Column:
    """An expression chosen by role."""
    out = F
    for name, r in template.roles.items():
        out = out.when(role == name, value(r))
    return out.otherwise(other)


def format_conversations(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """conv_id, segments, formatted, misplaced and complete for every conversation.

    `turns` has conv_id, turn, role and text, one row a turn. `segments` is an array of (text,
    loss) whose texts together are `formatted`; loss marks what a model learns to write.
    `misplaced` is the index of the first turn out of order (null if there is none), and `complete`
    tells whether the last speaker may end a conversation. Conversations out of order are formatted
    all the same, so the caller decides about them.

    Turns are sorted by `turn` (null last), then role and text; repeated rows stay. A null text
    counts as empty, and so does a null role, which no template knows. Rows with a null conv_id make
    one conversation. A conversation must fit in one row.
    """
    turn = F.struct(F.col("turn").isNull().alias("last"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    segment = lambda text, loss: F.struct(text.alias("text"), F.lit(loss).alias("loss"))

    def segments(t: Column) -> Column:
        text = escaped(t["text"], template)
        known = lambda r: F.array(segment(F.lit(r.begin), False), segment(text, r.learned), segment(F.lit(r.end), False))
        head = F.concat(F.lit(template.other.begin), escaped(t["role"], template), F.lit(template.named))
        return _by_role(t["role"], template, known, F.array(segment(head, False), segment(text, template.other.learned), segment(F.lit(template.other.end), False)))

    def in_order(t: Column, i: Column) -> Column:
        state = F.get("turns", i - 1)["role"]
        return F.when(i == 0, t["role"].isin(*template.first)).otherwise(_by_role(state, template, lambda r: t["role"].isin(*r.then), F.lit(False)))

    steps = F.transform("turns", lambda t, i: F.struct(segments(t).alias("segments"), in_order(t, i).alias("fits")))
    made = whole.select("conv_id", steps.alias("steps"), F.element_at("turns", -1)["role"].isin(*template.last).alias("complete"))
    place = F.array_position(F.transform("steps", lambda s: s["fits"]), False)
    made = made.select("conv_id", F.flatten(F.transform("steps", lambda s: s["segments"])).alias("segments"), F.nullif(place, F.lit(0)).alias("place"), "complete")
    formatted = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    return made.select("conv_id", "segments", formatted.alias("formatted"), (F.col("place") - 1).cast("int").alias("misplaced"), "complete")


def read_turns(formatted: Column, template: Template = INSTRUCTIONS) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    ends = "|".join(re.escape(r.end) for r in (*template.roles.values(), template.other))
    pieces = F.filter(F.split(formatted, f"(?<={ends})"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        inner = lambda r: F.substring(piece, F.lit(len(r.begin) + 1), F.length(piece) - len(r.begin) - len(r.end))
        made = lambda role, text: F.struct(unescaped(role, template).alias("role"), unescaped(text, template).alias("text"))
        named = inner(template.other)
        at = F.position(F.lit(template.named), named)
        out = F
        for name, r in template.roles.items():
            out = out.when(piece.startswith(r.begin), made(F.lit(name), inner(r)))
        return out.otherwise(made(F.substring(named, F.lit(1), at - 1), F.substring(named, at + len(template.named), F.length(named))))

    return F.transform(pieces, turn)


def conversation_digests(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Sizes and digests of every formatted conversation, read back from the formatted text.

    Columns: conv_id; n_turns; turns_sha256, of each turn's role, line feed, text and line feed;
    loss_chars and loss_sha256, of all text that is learned; formatted_chars; misplaced and
    complete, as `format_conversations` gives them.
    """
    made = format_conversations(turns, template)
    read = made.withColumn("turns", read_turns(F.col("formatted"), template))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"], template)), "")
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "misplaced",
        "complete",
    )
