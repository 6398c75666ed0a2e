"""Render chat turns as a training string with a loss mask, and parse that string back into turns.

    <s><|user|>
    Say <\\/s></s><|assistant|>
    No.</s>

Roles and texts are escaped by inserting a backslash after the first character of every control
string and after every backslash. This is lossless, and prevents content from terminating its own
turn or injecting another.

Uses only built-in Spark expressions and runs in time linear in the text length.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN = "<s>"
ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
END = "</s>"
# Special tokens used by this template and by other common chat templates.
CONTROL_STRINGS = (BEGIN, END, "<|", "|>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

# Per-character loss mask values: context, training target and end-of-turn marker.
CONTEXT, LEARNED, TURN_END = "0", "1", "."


def format_chats(df: DataFrame, target_role: str = "assistant") -> DataFrame:
    """Render the `turns` column as `formatted` text with a `loss_mask` of the same length.

    Null `turns` produces nulls, and an empty array produces only the `BEGIN` token. A null role or
    text is treated as an empty string. All rows (including duplicates) and other columns are
    preserved. The two output columns are overwritten if they already exist.
    """

    def render_header(turn: Column) -> Column:
        return F.concat(F.lit(ROLE_OPEN), escape(turn.role), F.lit(ROLE_CLOSE))

    def render_turn(turn: Column) -> Column:
        return F.concat(render_header(turn), escape(turn.text), F.lit(END))

    def build_turn_mask(turn: Column) -> Column:
        mask_char = F.when(turn.role == target_role, LEARNED).otherwise(CONTEXT)
        return F.concat(
            F.repeat(F.lit(CONTEXT), F.length(render_header(turn))),
            F.repeat(mask_char, F.length(escape(turn.text))),
            F.lit(TURN_END * len(END)),
        )

    def join_with_prefix(prefix: str, parts: Column) -> Column:
        return F.concat(F.lit(prefix), F.array_join(parts, ""))

    return df.withColumns(
        {
            "formatted": join_with_prefix(BEGIN, F.transform("turns", render_turn)),
            "loss_mask": join_with_prefix(
                CONTEXT * len(BEGIN), F.transform("turns", build_turn_mask)
            ),
        }
    )


def add_audit_columns(chats_df: DataFrame) -> DataFrame:
    """Add counts and checksums of the content parsed back from `formatted` and `loss_mask`.

    Recompute `n_turns`, `turns_sha256`, `loss_chars` and `loss_sha256` from the source data to
    verify that no turn was lost or modified and that the loss mask covers exactly the target text.
    """
    formatted = F.col("formatted")
    newline = F.lit("\n")
    turns = parse_turns(formatted)
    loss_text = extract_loss_text(formatted, F.col("loss_mask"))
    lines = F.transform(
        turns, lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    return chats_df.withColumns(
        {
            "n_turns": F.array_size(turns).cast("bigint"),
            "turns_sha256": F.sha2(F.array_join(lines, ""), 256),
            "loss_chars": F.length(loss_text).cast("bigint"),
            "loss_sha256": F.sha2(loss_text, 256),
            "formatted_chars": F.length(formatted).cast("bigint"),
        }
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into its original turns."""

    def parse_turn(rendered_turn: Column) -> Column:
        parts = F.split(
            F.substr(rendered_turn, F.lit(len(ROLE_OPEN) + 1)), re.escape(ROLE_CLOSE), 2
        )
        return F.struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    rendered_turns = F.split(F.substr(formatted, F.lit(len(BEGIN) + 1)), re.escape(END))
    return F.transform(F.array_remove(rendered_turns, ""), parse_turn)


def extract_loss_text(formatted: Column, loss_mask: Column) -> Column:
    """Return the unescaped text selected by the loss mask, concatenated without separators."""

    def apply_mask(rendered_turn: Column, mask: Column) -> Column:
        n_loss_chars = F.length(F.replace(mask, F.lit(CONTEXT)))
        return unescape(F.substr(rendered_turn, F.instr(mask, LEARNED), n_loss_chars))

    turn_masks = F.split(loss_mask, re.escape(TURN_END * len(END)))
    return F.array_join(
        F.zip_with(F.split(formatted, re.escape(END)), turn_masks, apply_mask), ""
    )


def escape(text: Column) -> Column:
    """Escape control strings and backslashes in `text`. Null becomes an empty string."""
    escape_pattern = "|".join(map(re.escape, ("\\", *CONTROL_STRINGS)))
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), f"(?={escape_pattern}).", r"$0\\"
    )


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by `escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")
