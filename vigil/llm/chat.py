"""Chat training examples by prefix-target expansion, in native columns only.

Every assistant turn becomes an example of its own: all turns before it are context, and
only that reply is trainable.  The template marks each turn with control strings; the same
strings inside a role or text are broken up by a backslash, so that a text can't fake a
turn, and the original can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"
#: A backslash, or the first character of a control string of this or other common templates.
GUARDED = r"\\|<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])"


def escape(text: Column) -> Column:
    """Break up control strings; ``unescape`` gives the original back."""
    return F.regexp_replace(text, GUARDED, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\<\[])\\", "$1")


def expand_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One example per assistant turn: ``conv_id, n_turns, text, loss_start, loss_end, is_whole``.

    ``text`` holds the turns up to and including the reply; the reply's own escaped text,
    from ``loss_start`` up to ``loss_end`` in code points, is all that is trained on.  A
    conversation that ends without a reply gives one more example with nothing to train
    on, so that no turn is lost.  ``is_whole`` marks the last example, which holds all turns.

    - Turns are ordered by number, equal numbers by role and text; null numbers come first.
    - A null role or text counts as empty; repeated rows are repeated turns.
    - Rows without a conversation id form one conversation with a null id.
    - A conversation has to fit in one row, as its last example holds all of it.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    gathered = turns.groupBy(F.col(conv_col).alias("conv_id")).agg(F.array_sort(F.collect_list(
        F.struct(F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text")))).alias("turns"))
    heads = F.transform("turns", lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(BODY)))
    marked = gathered.select("conv_id", F.transform("turns", lambda t: t["role"] == TRAINED_ROLE).alias("trained"),
                             heads.alias("heads"), F.transform("turns", lambda t: escape(t["text"])).alias("texts"))
    whole = F.zip_with("heads", "texts", lambda head, body: F.concat(head, body, F.lit(END)))
    wanted = F.expr("filter(sequence(1, size(trained)), i -> trained[i - 1] OR i = size(trained))")
    examples = marked.select("conv_id", "trained", "heads", "texts", whole.alias("whole"), F.explode(wanted).alias("n_turns"))
    at = F.col("n_turns") - 1
    start = F.length(F.array_join(F.slice("whole", 1, at), "")) + F.length(F.col("heads")[at])
    size = F.when(F.col("trained")[at], F.length(F.col("texts")[at])).otherwise(0)
    return examples.select("conv_id", "n_turns", F.array_join(F.slice("whole", F.lit(1), F.col("n_turns")), "").alias("text"),
                           start.alias("loss_start"), (start + size).alias("loss_end"),
                           (F.col("n_turns") == F.size("trained")).alias("is_whole"))


def trained_text(text: Column, start: Column, end: Column) -> Column:
    """The original text under the loss mask of an example."""
    return unescape(F.substring(text, start + 1, end - start))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of ``(role, text)``."""
    split_at = lambda value, mark: F.split(value, mark.replace("|", r"\|"), -1)
    bodies = F.filter(split_at(text, END), lambda part: part != "")
    return F.transform(bodies, lambda part: F.struct(
        unescape(F.substring(split_at(part, BODY)[0], len(TURN) + 1, 2**31 - 1)).alias("role"),
        unescape(split_at(part, BODY)[1]).alias("text")))
