"""Render conversations for instruction tuning so that they can be read back exactly.

The template marks user turns as ``[INST] text [/INST]``, assistant turns as
``text</s>`` and any other role as ``[TURN role] text [/TURN]``. Rendered text is
parsed again and compared with the source. Content that misleads the parser is
written with character entities behind the mark ``&esc;``: first in the turns
that fail alone, then in every turn of a conversation that still differs.
Everything is built from column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USER = ("[INST] ", " [/INST]")
ASSISTANT = ("", "</s>")
OTHER_END = " [/TURN]"
ESCAPED = "&esc;"
#: Characters that control strings need, with their entities; the ampersand first.
ENTITIES = [("&", "&amp;"), ("<", "&lt;"), ("[", "&#91;"), ("]", "&#93;")]
BLOCK = r"(?s)\[INST\] .*? \[/INST\]|\[TURN [^\]]*\] .*? \[/TURN\]|.*?</s>"


def escape(text: Column) -> Column:
    for character, entity in ENTITIES:
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def unescape(text: Column) -> Column:
    for character, entity in reversed(ENTITIES):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def render(role: Column, text: Column) -> Column:
    """One turn in the template."""
    return (F.when(role == "user", F.concat(F.lit(USER[0]), text, F.lit(USER[1])))
            .when(role == "assistant", F.concat(text, F.lit(ASSISTANT[1])))
            .otherwise(F.concat(F.lit("[TURN "), escape(role), F.lit("] "), text, F.lit(OTHER_END))))


def _turn(block: Column) -> Column:
    """Role and text of one parsed block, told apart by its end."""
    role = F.substring_index(F.substring_index(block, "]", 1), "[TURN ", -1)
    between = lambda start, end: F.substr(block, start + F.lit(1), F.length(block) - start - F.lit(end))
    raw = (F.when(block.endswith(ASSISTANT[1]), between(F.lit(0), len(ASSISTANT[1])))
           .when(block.endswith(USER[1]), between(F.lit(len(USER[0])), len(USER[1])))
           .otherwise(between(F.length(role) + F.lit(len("[TURN ] ")), len(OTHER_END))))
    name = (F.when(block.endswith(ASSISTANT[1]), "assistant").when(block.endswith(USER[1]), "user")
            .otherwise(unescape(role)))
    text = F.when(raw.startswith(ESCAPED), unescape(F.substr(raw, F.lit(len(ESCAPED) + 1)))).otherwise(raw)
    return F.struct(name.alias("role"), text.alias("text"))


def parse(rendered: Column) -> Column:
    """The turns of a rendered conversation, as an array of role and text."""
    return F.transform(F.regexp_extract_all(rendered, F.lit(BLOCK), F.lit(0)), _turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render each conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, ``formatted`` and the ``turns`` read back from it. Turns go
    by ``turn``, equal ones by role and text, so repeated rows stay repeated; a
    null text or role is empty. An empty table gives an empty table.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    safe = render(F.col("role"), F.concat(F.lit(ESCAPED), escape(F.col("text"))))
    plain = render(F.col("role"), F.col("text"))
    same = parse(plain) == F.array(F.struct("role", "text"))
    rows = rows.select("conv_id", F.struct("turn", "role", "text", F.when(same, plain).otherwise(safe).alias("body")).alias("row"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    first = F.array_join(F.transform("rows", lambda r: r["body"]), "")
    source = F.transform("rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text")))
    all_safe = F.array_join(F.transform("rows", lambda r: render(r["role"], F.concat(F.lit(ESCAPED), escape(r["text"])))), "")
    tried = whole.withColumn("first", first)
    formatted = tried.select("conv_id", F.when(parse(F.col("first")) == source, F.col("first")).otherwise(all_safe).alias("formatted"))
    return formatted.withColumn("turns", parse(F.col("formatted")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What training would see of each conversation, read back from its rendered text.

    ``turns_sha256`` covers role and text of every turn, each followed by a line
    break; the ``loss_`` columns cover the assistant texts, where loss is taken.
    """
    done = format_conversations(turns)
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: t["text"]), "")
    return (done.withColumn("loss", loss)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(every, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
