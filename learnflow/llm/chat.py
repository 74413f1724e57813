"""Format conversations as training text with turn marks and a loss mask.

A conversation becomes one text: each run of turns by one role is opened by
``<|im_start|>role`` and a line end and closed by ``<|im_end|>`` and a line
end; turns inside a run are parted by ``<|im_next|>``. Control strings that
occur inside a text, those of other common templates included, get a backslash
after their opening, so no text can pass for a mark, and removing it restores
the text exactly. All of it is DataFrame expressions on the sorted turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>"
# Opening and rest of the control strings, with the backslashes that escaping has put between them:
# <|im_start|> <|im_next|> <|im_end|> <|endoftext|> <s> </s> [INST] [/INST] <<SYS>> <</SYS>>
CONTROL = r"(<\||</?|\[/?)(\\*)((?:im_start|im_next|im_end|endoftext)\|>|s>|SYS>>|INST\])"
ESCAPED = r"(<\||</?|\[/?)\\(\\*)((?:im_start|im_next|im_end|endoftext)\|>|s>|SYS>>|INST\])"


def escape(text: Column) -> Column:
    """``text`` without control strings; :func:`unescape` undoes it."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def format_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """``(conv_id, text, segments)`` for each conversation.

    ``segments`` cuts ``text`` into ``(text, loss)`` pieces; ``loss`` marks
    what a model is trained on, the texts of ``trained_role``. Turns come in
    the order of their number, null first; ties are ordered by role and text,
    and repeated rows are repeated turns. Null texts and roles count as empty.
    Rows without a conversation id form one conversation.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    rows = turns.groupBy(F.col(id_col).alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct(F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text")))).alias("turns")
    )

    def piece(turn: Column, k: Column) -> Column:
        """The mark before a turn and the turn's text."""
        opening = F.concat(F.lit(START), F.url_encode(turn["role"]), F.lit("\n"))
        continues = (k > 0) & (F.get("turns", k - 1)["role"] == turn["role"])
        mark = F.when(continues, F.lit(NEXT)).when(k > 0, F.concat(F.lit(f"{END}\n"), opening)).otherwise(opening)
        return F.array(
            F.struct(mark.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"), (turn["role"] == trained_role).alias("loss")),
        )

    closing = F.array(F.struct(F.lit(f"{END}\n").alias("text"), F.lit(False).alias("loss")))
    segments = F.concat(F.flatten(F.transform("turns", piece)), closing)
    return rows.select("conv_id", segments.alias("segments")).select(
        "conv_id", F.array_join("segments.text", "").alias("text"), "segments"
    )


def read_turns(text: Column) -> Column:
    """The turns ``array<struct<role, text>>`` that a formatted text holds."""
    runs = F.split(text, r"<\|im_end\|>\n")
    runs = F.slice(runs, F.lit(1), F.size(runs) - 1)  # what follows the last mark is empty

    def turns_of(run: Column) -> Column:
        line_end = F.instr(run, "\n")
        role = F.url_decode(F.substring(run, F.lit(len(START) + 1), line_end - len(START) - 1))
        texts = F.split(F.substring(run, line_end + 1, F.length(run)), r"<\|im_next\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(runs, turns_of))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, in order and unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def digests(formatted: DataFrame) -> DataFrame:
    """What the turns and the loss mask of each formatted conversation read back as, as lengths and SHA-256 digests."""
    back = formatted.select("conv_id", "text", read_turns(F.col("text")).alias("turns"), trained_text(F.col("segments")).alias("trained"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
