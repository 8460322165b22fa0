"""Chat formatting with Spark expressions: turn rows to one marked-up text per
conversation, and back.

A message is written ``<|start|>user<|text|>Hello<|turn|>Anyone?<|end|>``.
Adjacent turns of one role share a message, with ``<|turn|>`` between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, TURN, END = "<|start|>", "<|text|>", "<|turn|>", "<|end|>"
# What may follow < or [ in the marks of chat templates: <|...|>, <s>, </s>, [INST], [/INST].
CONTROL = r"(\||/?s>|/?INST\])"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """Put a backslash behind the first character of every control string,
    before any that stand there already."""
    return F.regexp_replace(text, F.lit(rf"([<\[])(\\*){CONTROL}"), F.lit(r"$1\\$2$3"))


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, F.lit(rf"([<\[])\\(\\*){CONTROL}"), F.lit("$1$2$3"))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``mask``, which
    for every turn says how many characters to ``skip`` and how many to ``learn``.
    Only the texts of assistant turns are learned, never a mark.

    Turns are ordered by number, then role and text, repeated rows included;
    null numbers come first. A null text or role counts as empty. Rows without
    a conversation id form one conversation. No rows give no conversations.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    escaped(F.coalesce("text", F.lit(""))).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("said"))

    def opening(turn: Column, at: Column) -> Column:
        """The marks between the previous turn's text and this one's."""
        message = F.concat(F.lit(START), escaped(turn["role"]), F.lit(TEXT))
        before = F.try_element_at("said", F.nullif(at, F.lit(0)))["role"]
        return (F.when(at == 0, message).when(before == turn["role"], F.lit(TURN))
                .otherwise(F.concat(F.lit(END), message)))

    written = ordered.withColumn("parts", F.transform("said", lambda turn, at: F.struct(
        opening(turn, at).alias("marks"), turn["text"].alias("text"),
        (turn["role"] == LEARNED_ROLE).alias("learned"))))
    marks = lambda part: F.length(part["marks"])
    size = lambda part: F.length(part["text"])
    return written.select(
        "conv_id",
        F.concat(F.array_join(F.transform(
            "parts", lambda part: F.concat(part["marks"], part["text"])), ""),
            F.lit(END)).alias("formatted"),
        F.transform("parts", lambda part: F.struct(
            (marks(part) + F.when(part["learned"], 0).otherwise(size(part))).alias("skip"),
            F.when(part["learned"], size(part)).otherwise(0).alias("learn"))).alias("mask"))


def read_turns(formatted: str = "formatted") -> Column:
    """The turns of a formatted text, in order, as an array of role and text."""
    messages = F.filter(F.split(formatted, r"<\|end\|>"), lambda message: message != "")

    def turns(message: Column) -> Column:
        parts = F.split(message, r"<\|(?:start|text|turn)\|>")
        return F.transform(F.slice(parts, 3, F.size(parts)), lambda text: F.struct(
            unescaped(parts[1]).alias("role"), unescaped(text).alias("text")))

    return F.flatten(F.transform(messages, turns))


def learned_text(formatted: str = "formatted", mask: str = "mask") -> Column:
    """All text under the loss mask, unescaped, with nothing in between."""
    state = F.struct(F.lit(1).alias("at"), F.array().cast("array<string>").alias("texts"))

    def take(state: Column, turn: Column) -> Column:
        start = state["at"] + turn["skip"]
        text = F.when(turn["learn"] > 0, unescaped(F.substr(formatted, start, turn["learn"])))
        return F.struct((start + turn["learn"]).alias("at"),
                        F.concat(state["texts"], F.array(text)).alias("texts"))

    return F.array_join(F.aggregate(mask, state, take, lambda state: state["texts"]), "")


def chat_digests(chats: DataFrame) -> DataFrame:
    """What reading each formatted conversation back gives: its number of turns,
    and lengths and SHA-256 digests of its turns and of the learned text."""
    lines = F.transform("turns", lambda turn: F.concat(
        turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return (chats.withColumns({"turns": read_turns(), "learned": learned_text()})
            .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                    F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("bigint").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("bigint").alias("formatted_chars")))
