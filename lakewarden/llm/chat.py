"""Format conversations as training text with a per-segment loss mask.

A template defines the turn delimiters and a finite-state machine whose state is the role of the
previous turn. Formatting is reversible: escaping prevents delimiter injection, and ``read_turns``
recovers the original turns.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.numbers import integer_divide
from lakewarden.llm.documents import text_or_empty
from lakewarden.operators.ordering import with_running_total

# The state before the first turn.
START_STATE = "<start>"

_ESCAPE_CHAR = "\\"
# Roles not defined in the template are URL-encoded and written with this prefix.
_UNKNOWN_LABEL = "?"
_LABEL_PATTERN = r"[\w?.*+%-]+"


@dataclass(frozen=True)
class Role:
    """A role's label, the states it may follow, and whether its text contributes to the loss."""

    label: str
    follows: tuple[str, ...]
    loss: bool = False


def _default_roles() -> dict[str, Role]:
    return {
        "system": Role("System", follows=(START_STATE,)),
        "user": Role("User", follows=(START_STATE, "system", "assistant")),
        "assistant": Role("Assistant", follows=("user", "tool"), loss=True),
        "tool": Role("Tool", follows=("assistant", "tool")),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``opening``, the role label, ``separator``, escaped text and ``closing``.

    ``final_roles`` are the accepting states. If ``loss_on_closing`` is set, the closing delimiter
    contributes to the loss whenever the turn's text does.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>\n"
    roles: Mapping[str, Role] = field(default_factory=_default_roles)
    final_roles: tuple[str, ...] = ("assistant",)
    loss_on_closing: bool = False

    def __post_init__(self):
        if any(
            len(delimiter) < 2 or _ESCAPE_CHAR in delimiter
            for delimiter in self._controls()
        ):
            raise ValueError(
                "Markers need two visible characters and may hold no backslash"
            )
        if any(
            self.closing.startswith(self.closing[i:])
            for i in range(1, len(self.closing))
        ):
            raise ValueError("The closing may not end the way it starts")
        labels = [role.label for role in self.roles.values()]
        all_ascii_words = all(re.fullmatch(r"\w+", label, re.ASCII) for label in labels)
        if (
            not all_ascii_words
            or len(set(labels)) < len(labels)
            or re.match(f"{_LABEL_PATTERN}|\\Z", self.separator)
        ):
            raise ValueError(
                "Labels must be distinct ASCII words that the separator ends"
            )

    def _controls(self) -> tuple[str, str]:
        return self.opening.strip(), self.closing.strip()

    def escape(self, text: Column) -> Column:
        """Insert a backslash after each backslash and each delimiter's first character."""
        pattern = "|".join(map(re.escape, (_ESCAPE_CHAR, *self._controls())))
        return F.regexp_replace(text, f"(?s)(?={pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether the state machine allows a transition from ``state`` to ``role``."""
        allowed_states = _lookup(
            {name: list(spec.follows) for name, spec in self.roles.items()}, role
        )
        return F.coalesce(F.array_contains(allowed_states, state), F.lit(False))

    def segments(self, role: Column, text: Column) -> Column:
        """Render a turn as an array of ``(text, loss)`` structs: header, body and closing."""
        labels = {name: spec.label for name, spec in self.roles.items()}
        label = F.coalesce(
            _lookup(labels, role), F.concat(F.lit(_UNKNOWN_LABEL), F.url_encode(role))
        )
        has_loss = role.isin([name for name, spec in self.roles.items() if spec.loss])
        parts = [
            (F.concat(F.lit(self.opening), label, F.lit(self.separator)), F.lit(False)),
            (self.escape(text), has_loss),
            (F.lit(self.closing), has_loss & self.loss_on_closing),
        ]
        return F.array(
            *(F.struct(part.alias("text"), mask.alias("loss")) for part, mask in parts)
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of ``(role, text)`` structs."""
        header_pattern = (
            f"^{re.escape(self.opening)}({_LABEL_PATTERN}){re.escape(self.separator)}"
        )
        role_by_label = {spec.label: name for name, spec in self.roles.items()}

        def parse_turn(turn: Column) -> Column:
            label = F.regexp_extract(turn, header_pattern, 1)
            role = F.coalesce(
                _lookup(role_by_label, label), F.url_decode(F.substr(label, F.lit(2)))
            )
            text = self.unescape(F.regexp_replace(turn, header_pattern, ""))
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.closing)), ""), parse_turn
        )


def _lookup(mapping: Mapping[str, str | list[str]], key: Column) -> Column:
    literals = (F.lit(item) for entry in mapping.items() for item in entry)
    return F.try_element_at(F.create_map(*literals), key)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate,
    *,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    turns_per_part: int = 1_024,
) -> DataFrame:
    """Format and validate conversations from a table with one row per turn.

    Returns the id, ``part``, ``n_turns``, ``text``, ``segments``, ``faults``, ``valid`` and
    ``complete``. Each conversation produces one row (part 0) unless it exceeds ``turns_per_part``
    turns, in which case it is split into parts that each start from the previous part's end state.

    No turns are dropped. An invalid transition is recorded in ``faults`` with its position, and
    validation continues from that turn's role. ``complete`` indicates whether the part ends in an
    accepting state. Null roles and texts are treated as empty, and null turn numbers sort last.
    Tied or duplicate turns are all kept, ordered by role and text. Rows with a null id are grouped
    into one conversation.
    """
    normalized_df = turns_df.select(
        F.col(id_column).alias("id"),
        F.isnull(order_column).alias("unnumbered"),
        F.col(order_column).alias("turn"),
        text_or_empty(role_column).alias("role"),
        text_or_empty(text_column).alias("text"),
    )
    sort_columns = ["unnumbered", "turn", "role", "text"]
    numbered_df = with_running_total(
        normalized_df, ["id"], sort_columns, F.lit(1), "position"
    )
    parts_df = _split_into_parts(numbered_df, turns_per_part)

    def check_transition(turn: Column, index: Column) -> Column:
        state = F.coalesce(F.get("turns", index - 1)["role"], "entry_state")
        violation = F.struct(
            turn["position"].alias("position"),
            state.alias("state"),
            turn["role"].alias("role"),
        )
        return F.when(~template.allows(state, turn["role"]), violation)

    segments = F.transform(
        "turns", lambda turn: template.segments(turn["role"], turn["text"])
    )
    return parts_df.withColumns(
        {
            "segments": F.flatten(segments),
            "faults": F.array_compact(F.transform("turns", check_transition)),
        }
    ).select(
        F.col("id").alias(id_column),
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join("segments.text", "").alias("text"),
        "segments",
        "faults",
        (F.size("faults") == 0).alias("valid"),
        F.element_at("turns", -1)["role"]
        .isin(list(template.final_roles))
        .alias("complete"),
    )


def _split_into_parts(numbered_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Group turns into ``(id, part, turns, entry_state)`` rows.

    The role of a part's last turn becomes the ``entry_state`` of the next part.
    """
    part = integer_divide(F.col("position") - 1, turns_per_part)
    next_part = integer_divide(F.col("position"), turns_per_part)
    is_in_part = F.col("part") == part
    turn_in_part = F.when(is_in_part, F.struct("position", "role", "text"))
    previous_role = F.max(F.when(~is_in_part, F.col("role")))
    return (
        numbered_df.withColumn("part", F.explode(F.sequence(part, next_part)))
        .groupBy("id", "part")
        .agg(
            F.sort_array(F.collect_list(turn_in_part)).alias("turns"),
            F.coalesce(previous_role, F.lit(START_STATE)).alias("entry_state"),
        )
        .filter(F.size("turns") > 0)
    )
