"""Normalize chat records to a canonical schema: a list of turns, each with a role and text.

A record's nested field paths are hashed into a fingerprint that selects a declared layout. This
allows one table to mix sources, and adding a source only requires declaring its layout.

Uses only built-in Spark expressions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import unique_column_name

TURNS_SCHEMA = "array<struct<role: string, text: string>>"

# Aliases for the user and assistant roles in public datasets. Other roles are left unchanged.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


@dataclass(frozen=True)
class TurnSpec:
    """Maps the field at `path` to a single turn with a fixed `role`.

    If the `detail` field is non-empty, it is appended after a blank line. An `optional` turn is
    omitted when its field is missing or null.
    """

    role: str
    path: str
    detail: str | None = None
    optional: bool = False

    def fields(self) -> dict[str, bool]:
        """Map each field path this spec reads to whether it is required."""
        return {self.path: not self.optional} | (
            {self.detail: False} if self.detail else {}
        )

    def turns(self, record: Column) -> Column:
        """Extract the array of turns from a variant record."""
        text = _get_variant_string(record, self.path)
        detail = (
            F.nullif(_get_variant_string(record, self.detail), F.lit(""))
            if self.detail
            else F.lit(None)
        )
        turns = F.array(
            F.struct(F.lit(self.role), F.concat_ws("\n\n", text, detail))
        ).cast(TURNS_SCHEMA)
        return F.when(text.isNull() & F.lit(self.optional), F.array()).otherwise(turns)


@dataclass(frozen=True)
class MessageListSpec:
    """Maps each message in the array at `path` to a turn, using the `role` and `text` fields.

    If the `text` field is itself an array, `part` names the element field to concatenate.
    """

    path: str
    role: str
    text: str
    part: str | None = None

    def fields(self) -> dict[str, bool]:
        """Map each field path this spec reads to whether it is required."""
        text_path = f"{self.text}[].{self.part}" if self.part else self.text
        return {f"{self.path}[].{self.role}": True, f"{self.path}[].{text_path}": True}

    def turns(self, record: Column) -> Column:
        """Extract the array of turns from a variant record."""
        role_map = F.map_from_arrays(
            F.lit(list(ROLE_ALIASES)), F.lit(list(ROLE_ALIASES.values()))
        )

        def to_turn(message: Column) -> Column:
            role = _get_variant_string(message, self.role)
            text = _get_variant_string(message, self.text)
            if self.part:
                text = F.transform(
                    _get_variant_array(message, self.text),
                    lambda p: _get_variant_string(p, self.part),
                )
            return F.struct(
                F.coalesce(role_map[role], role, F.lit("")), F.concat_ws("", text)
            )

        turns = F.transform(_get_variant_array(record, self.path), to_turn).cast(
            TURNS_SCHEMA
        )
        return F.coalesce(turns, F.array())


ChatLayout = Sequence[TurnSpec | MessageListSpec]

_SYSTEM_TURN = TurnSpec("system", "system", optional=True)

LAYOUTS: Mapping[str, ChatLayout] = {
    "turns": [MessageListSpec("turns", "role", "text")],
    "messages": [_SYSTEM_TURN, MessageListSpec("messages", "role", "content")],
    "message_parts": [
        _SYSTEM_TURN,
        MessageListSpec("messages", "role", "content", part="text"),
    ],
    "conversations": [_SYSTEM_TURN, MessageListSpec("conversations", "from", "value")],
    "instruction": [
        _SYSTEM_TURN,
        TurnSpec("user", "instruction", "input"),
        TurnSpec("assistant", "output"),
    ],
    "prompt_completion": [
        _SYSTEM_TURN,
        TurnSpec("user", "prompt"),
        TurnSpec("assistant", "completion"),
    ],
    "prompt_response": [
        _SYSTEM_TURN,
        TurnSpec("user", "prompt"),
        TurnSpec("assistant", "response"),
    ],
    "question_answer": [
        TurnSpec("user", "question.text", "context"),
        TurnSpec("assistant", "answer.text"),
    ],
}


def canonical_turns(
    rows: DataFrame, record: str = "record", layouts: Mapping[str, ChatLayout] = LAYOUTS
) -> DataFrame:
    """Parse the JSON column `record` and add `fingerprint`, `layout` and `turns` columns.

    The fingerprint ignores field order and fields that no layout reads. A null role or text becomes
    an empty string. Null, malformed or unmatched records are kept with null `layout` and `turns`;
    use `extract_field_paths` to inspect their fields. All rows (including duplicates) and other
    columns are preserved. The three output columns are overwritten if they already exist.
    """
    layout_by_paths = _index_layouts_by_paths(layouts)
    known_paths = sorted(set().union(*layout_by_paths))
    layout_by_fingerprint = F.map_from_arrays(
        F.array(*(F.xxhash64(F.lit(sorted(paths))) for paths in layout_by_paths)),
        F.lit(list(layout_by_paths.values())),
    )
    parsed_col = unique_column_name(rows, "parsed")
    paths = F.filter(
        extract_field_paths(F.col(parsed_col)), lambda path: path.isin(known_paths)
    )
    branches = [
        F.when(
            F.col("layout") == name,
            F.concat(*(spec.turns(F.col(parsed_col)) for spec in layout)),
        )
        for name, layout in layouts.items()
    ]
    return (
        rows.withColumn(parsed_col, F.try_parse_json(record))
        .withColumn("fingerprint", F.xxhash64(paths))
        .withColumn("layout", layout_by_fingerprint[F.col("fingerprint")])
        .withColumn("turns", F.coalesce(*branches))
        .drop(parsed_col)
    )


def extract_field_paths(record: Column) -> Column:
    """Return the sorted paths of all leaf fields in a variant, such as "messages[].role"."""

    def consume_token(state: Column, token: Column) -> Column:
        """Advance the parser by one token of a schema string such as OBJECT<a: ARRAY<STRING>>."""
        parent_path = F.element_at(state.parents, -1)
        field_name = F.btrim(F.left(token, F.length(token) - 1), F.lit("`"))
        field_path = F.concat_ws(".", F.nullif(parent_path, F.lit("")), field_name)
        pushed_state = state.withField(
            "parents", F.array_append(state.parents, state.path)
        )
        popped_state = state.withField(
            "parents", F.slice(state.parents, 1, F.size(state.parents) - 1)
        )
        return (
            F.when(token.endswith(":"), state.withField("path", field_path))
            .when(
                token == "ARRAY<",
                pushed_state.withField("path", F.concat(state.path, F.lit("[]"))),
            )
            .when(token == "OBJECT<", pushed_state)
            .when(token == ">", popped_state)
            .otherwise(
                state.withField("paths", F.array_append(state.paths, state.path))
            )
        )

    token_pattern = r"(?:(?:`[^`]*`)+|\w+):|\w+(?:<|\([\d,]+\))?|>"
    tokens = F.regexp_extract_all(F.schema_of_variant(record), F.lit(token_pattern), 0)
    initial_state = F.struct(F.lit(""), F.lit([""]), F.array()).cast(
        "struct<path: string, parents: array<string>, paths: array<string>>"
    )
    return F.aggregate(
        tokens, initial_state, consume_token, lambda state: F.sort_array(state.paths)
    )


def collect_turns(rows: DataFrame) -> DataFrame:
    """Group (`conv_id`, `turn`, `role`, `text`) rows into an ordered `turns` array per `conv_id`.

    A null role or text becomes an empty string. Turns are sorted by `turn` (nulls last), then role,
    then text. Duplicates are kept, and rows with a null `conv_id` form a single conversation. Each
    conversation must fit in one row.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    sortable_turn = F.struct(
        F.isnull("turn"), "turn", F.struct(role, text).alias("content")
    )
    return rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(sortable_turn)).content.alias("turns")
    )


def _index_layouts_by_paths(
    layouts: Mapping[str, ChatLayout],
) -> dict[frozenset[str], str]:
    """Map each valid set of field paths to its layout name, raising if layouts are ambiguous."""
    layout_by_paths = {}
    for name, layout in layouts.items():
        fields = {
            path: is_required
            for spec in layout
            for path, is_required in spec.fields().items()
        }
        optional_paths = [
            path for path, is_required in fields.items() if not is_required
        ]
        for n_omitted in range(len(optional_paths) + 1):
            for omitted in combinations(optional_paths, n_omitted):
                if (
                    existing := layout_by_paths.setdefault(
                        frozenset(fields) - set(omitted), name
                    )
                ) != name:
                    raise ValueError(
                        f"The layouts {existing} and {name} have the same fields."
                    )
    return layout_by_paths


def _get_variant_string(record: Column, path: str) -> Column:
    return F.try_variant_get(record, f"$.{path}", "string")


def _get_variant_array(record: Column, path: str) -> Column:
    return F.try_variant_get(record, f"$.{path}", "array<variant>")
