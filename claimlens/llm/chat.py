"""Chat examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
context, and only its text is trained on. Template, for each turn::

    ### role
    text</turn>

``#``, ``<`` and the backslash are replaced inside roles and texts by
two-character codes, so neither can hold a mark of the template, and
:func:`unescaped` gives back what was there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "### ", "</turn>\n"
_CODES = (("\\", "\\s"), ("#", "\\h"), ("<", "\\l"))


def escaped(text: Column) -> Column:
    for mark, code in _CODES:
        text = F.replace(text, F.lit(mark), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for mark, code in reversed(_CODES):
        text = F.replace(text, F.lit(code), F.lit(mark))
    return text


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN), F.replace(escaped(turn["role"]), F.lit("\n"), F.lit("\\n")), F.lit("\n"))


def chat_examples(conversations: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", target: str = "assistant") -> DataFrame:
    """One row per example: the conversation, ``example`` (from 0), ``formatted``, and where the trained text lies in it.

    ``loss_start`` counts characters from 0, ``loss_length`` characters. Turns
    after the last reply make a closing example that trains nothing
    (``loss_length`` 0), as does a conversation without replies, so the last
    example of a conversation holds all its turns.

    Turns are ordered by number, then role and text; null numbers come first.
    Null roles and texts count as empty. Rows whose conversation is null form
    one conversation. Repeated rows are turns of their own. Other columns are
    ignored; an empty table gives no rows. A conversation must fit in a task,
    as its last example holds all of it.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    turns = conversations.select(F.col(conversation).alias("id"), F.struct(F.col(turn).alias("turn"), empty(role).alias("role"), empty(text).alias("text")).alias("row"))
    talks = turns.groupBy("id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    last = F.size("rows") - 1
    ends = F.filter(F.sequence(F.lit(0), last), lambda i: (F.element_at("rows", i + 1)["role"] == target) | (i == last))
    examples = talks.select("id", "rows", F.posexplode(ends).alias("example", "end"))
    whole = lambda t: F.concat(_header(t), escaped(t["text"]), F.lit(END))
    final = F.element_at("rows", F.col("end") + 1)
    parts = examples.select("id", "example", F.array_join(F.transform(F.slice("rows", F.lit(1), F.col("end")), whole), "").alias("context"), final.alias("final"))
    loss = F.when(F.col("final.role") == target, F.length(escaped(F.col("final.text")))).otherwise(0)
    return parts.select(
        F.col("id").alias(conversation), "example", F.concat("context", whole(F.col("final"))).alias("formatted"),
        (F.length("context") + F.length(_header(F.col("final")))).alias("loss_start"), loss.alias("loss_length"),
    )


def parsed_turns(formatted: Column) -> Column:
    """The turns of an example as an array of (role, text)."""
    marked = F.filter(F.split(formatted, F.lit(END), -1), lambda t: t != "")
    role = lambda t: F.substring_index(t, "\n", 1)
    return F.transform(marked, lambda t: F.struct(
        unescaped(F.replace(F.substring(role(t), F.lit(len(TURN) + 1), F.length(role(t))), F.lit("\\n"), F.lit("\n"))).alias("role"),
        unescaped(F.substring(t, F.length(role(t)) + 2, F.length(t))).alias("text"),
    ))


def trained_text(formatted: Column, start: Column, length: Column) -> Column:
    """What lies under the loss mask, as it was before formatting."""
    return unescaped(F.substring(formatted, start + 1, length))


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples say: number and digest of its turns, size and digest of
    all trained text in order, and characters over all examples."""
    trained = F.struct("example", trained_text(F.col("formatted"), F.col("loss_start"), F.col("loss_length")).alias("text"))
    talks = examples.groupBy("conv_id").agg(
        F.max(F.struct("example", "formatted"))["formatted"].alias("last"), F.sort_array(F.collect_list(trained)).alias("trained"), F.sum(F.length("formatted")).alias("formatted_chars"),
    ).withColumns({"turns": parsed_turns(F.col("last")), "loss": F.array_join(F.col("trained.text"), "")})
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return talks.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
