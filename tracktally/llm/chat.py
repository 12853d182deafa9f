"""Format conversations for training from a declarative template, using only Spark built-ins.

A finite-state machine over the roles validates the turn order. Each turn becomes three segments
(header, text, terminator), each with a loss mask flag. Control strings in the text are escaped,
so message content cannot inject a turn and `parse_turns` recovers it exactly.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracktally.distributed.ordering import with_running_totals
from tracktally.llm.frames import column, text_of
from tracktally.storage.scratch import materialize

PART_TURNS = 1024

_REJECTED_STATE = -1
# A role missing from the template is written as the escape character, this marker, then its hex.
_UNKNOWN_ROLE = "?"


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn format and the allowed order of roles.

    A turn consists of `opening`, the role label, `separator`, the text, `closing` and `gap`.
    `moves` is the transition table (state -> role -> next state); its first key is the start state.
    """

    labels: Mapping[str, str] = field(
        default_factory=lambda: {
            "system": "System",
            "user": "User",
            "assistant": "Assistant",
            "tool": "Tool",
        }
    )
    moves: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "briefed", "user": "asked"},
            "briefed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked", "tool": "informed"},
            "informed": {"tool": "informed", "assistant": "answered"},
        }
    )
    final_states: tuple[str, ...] = ("answered",)
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_closing: bool = False
    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    gap: str = "\n"
    escape: str = "\\"

    def __post_init__(self):
        targets = {
            state for allowed in self.moves.values() for state in allowed.values()
        }
        if unknown := (targets | set(self.final_states)) - set(self.moves):
            raise ValueError(f"States without an entry in moves: {sorted(unknown)}")
        for marker in (self.opening, self.closing):
            if (
                not marker
                or marker[0].isalnum()
                or self.escape in marker
                or len(self.escape) != 1
            ):
                raise ValueError(
                    f"{marker!r} cannot be escaped by {self.escape!r} and a digit"
                )
        if any(
            self.closing.endswith(self.closing[:n]) for n in range(1, len(self.closing))
        ):
            raise ValueError(
                "A text could end in a way that completes the closing marker early"
            )
        labels = list(self.labels.values())
        if len(set(labels)) < len(labels) or any(
            self.separator in label for label in labels
        ):
            raise ValueError(
                "Labels must differ from each other and not hold the separator"
            )

    def escaped(self, text: Column) -> Column:
        """Replace the escape character and both markers with the escape character plus a digit."""
        return reduce(lambda acc, pair: F.replace(acc, *pair), self._codes(), text)

    def unescaped(self, text: Column) -> Column:
        """Reverse the replacements made by `escaped`."""
        return reduce(
            lambda acc, pair: F.replace(acc, *pair[::-1]), self._codes()[::-1], text
        )

    def _codes(self) -> list[tuple[Column, Column]]:
        controls = enumerate([self.escape, self.opening, self.closing])
        return [
            (F.lit(control), F.lit(f"{self.escape}{digit}"))
            for digit, control in controls
        ]


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Return one row per conversation and `part`, with (text, loss) `segments` and full `text`.

    A part holds up to `part_turns` turns regardless of their numbering, so a typical conversation
    is one row and no task has to hold an unbounded one. Every part has the conversation-level
    columns `n_parts`, `valid` (all transitions were allowed), `rejected_at` (the number of turns
    before the first invalid one) and `complete` (it ended in a final state). Invalid
    conversations are still formatted.

    Turns are sorted by number, nulls first, then by role and text. Duplicate rows are kept as
    separate turns. Null texts and roles become empty strings, and long texts are not truncated.
    A role missing from the template is encoded reversibly and fails validation. Rows with a null
    id form one conversation. Other columns are ignored, and empty input gives empty output.
    """
    df = turns_df.select(
        F.struct(column(conv_id).alias("id")).alias("key"),
        column(turn).alias("turn"),
        text_of(role).alias("role"),
        text_of(text).alias("text"),
    )
    df = _with_part(df, part_turns)
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    segments = F.flatten(
        F.transform(sorted_turns, lambda x: _build_turn_segments(x, template))
    )
    # Use a struct key: on its own, a constant `part` would be optimised away, causing a reshuffle.
    partition_key = F.struct("key", "part")
    # Repartition first: map-side aggregation would use memory without reducing the shuffle size.
    partitioned_df = df.withColumn("place", partition_key).repartition("place")
    parts_df = partitioned_df.groupBy("place").agg(segments.alias("segments"))
    return parts_df.join(
        _validate_role_order(df, template).withColumn("place", partition_key), "place"
    ).select(
        F.col("key.id").alias(conv_id),
        *("part", "n_parts", "valid", "complete", "rejected_at", "segments"),
        F.array_join(F.col("segments.text"), "").alias("text"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into an array of (role, text) structs."""
    role_by_label = _literal_map(
        {label: role for role, label in template.labels.items()}
    )

    def parse_turn(raw_turn: Column) -> Column:
        header = F.substring_index(raw_turn, template.separator, 1)
        label = F.substr(header, F.lit(len(template.opening) + 1))
        unknown_role = F.unhex(
            F.substr(label, F.lit(len(template.escape + _UNKNOWN_ROLE) + 1))
        )
        text = F.substr(raw_turn, F.length(header) + len(template.separator) + 1)
        role = F.coalesce(
            F.try_element_at(role_by_label, label), unknown_role.cast("string")
        )
        return F.struct(role.alias("role"), template.unescaped(text).alias("text"))

    terminator_regex = "".join(
        f"\\x{{{ord(char):x}}}" for char in template.closing + template.gap
    )
    return F.transform(
        F.array_remove(F.split(formatted, terminator_regex), ""), parse_turn
    )


def extract_loss_text(
    segments: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Concatenate and unescape the text of all segments included in the loss."""
    loss_segments = F.filter(segments, lambda segment: segment.loss)
    return template.unescaped(F.array_join(loss_segments.getField("text"), ""))


def _with_part(df: DataFrame, part_turns: int) -> DataFrame:
    """Add the `part` column, using distributed row numbering only for long conversations."""
    counts_df = df.groupBy("key").count()
    long_keys_df = materialize(
        counts_df.filter(F.col("count") > part_turns).select("key")
    )
    unsplit_df = df.withColumn("part", F.lit(0).cast("long"))
    if long_keys_df.isEmpty():
        return unsplit_df
    # Duplicate rows are interchangeable, so any tie-breaker produces the same parts.
    numbering_cols = {"tie": F.monotonically_increasing_id(), "n": F.lit(1)}
    split_df = df.join(long_keys_df, "key", "semi").withColumns(numbering_cols)
    split_df = with_running_totals(
        split_df, ["key"], ["turn", "role", "text", "tie"], ["n"]
    )
    split_df = split_df.select(
        *df.columns, F.expr(f"(n_so_far - 1) div {part_turns}").alias("part")
    )
    return unsplit_df.join(long_keys_df, "key", "anti").unionByName(split_df)


def _literal_map(entries: Mapping) -> Column:
    return F.create_map(*(F.lit(value) for entry in entries.items() for value in entry))


def _build_turn_segments(turn: Column, template: ChatTemplate) -> Column:
    def make_segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    fallback_label = F.concat(F.lit(template.escape + _UNKNOWN_ROLE), F.hex(turn.role))
    label = F.coalesce(
        F.try_element_at(_literal_map(template.labels), turn.role), fallback_label
    )
    is_loss_role = turn.role.isin(*template.loss_roles)
    return F.array(
        make_segment(
            F.concat(F.lit(template.opening), label, F.lit(template.separator)),
            F.lit(False),
        ),
        make_segment(template.escaped(turn.text), is_loss_role),
        make_segment(
            F.lit(template.closing + template.gap),
            is_loss_role & template.loss_on_closing,
        ),
    )


def _validate_role_order(df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Run the state machine on each part's roles from every state, then compose the results."""
    states = list(template.moves)
    transitions = _literal_map(
        {
            f"{states.index(state)} {role}": states.index(target)
            for state, allowed in template.moves.items()
            for role, target in allowed.items()
        }
    )

    def make_acc(state: Column, n_accepted: Column) -> Column:
        return F.struct(
            state.alias("state"), n_accepted.cast("long").alias("n_accepted")
        )

    def apply_turn(acc: Column, turn: Column) -> Column:
        target = F.try_element_at(transitions, F.concat_ws(" ", acc.state, turn.role))
        accepted = target.isNotNull().cast("long")
        return make_acc(
            F.coalesce(target, F.lit(_REJECTED_STATE)), acc.n_accepted + accepted
        )

    def apply_part(acc: Column, part: Column) -> Column:
        outcome = F.get(part.outcomes, acc.state)
        next_acc = make_acc(outcome.state, acc.n_accepted + outcome.n_accepted)
        return F.when(acc.state == _REJECTED_STATE, acc).otherwise(next_acc)

    roles = F.sort_array(F.collect_list(F.struct("turn", "role"))).alias("roles")
    outcomes = F.transform(
        F.lit(list(range(len(states)))),
        lambda state: F.aggregate("roles", make_acc(state, F.lit(0)), apply_turn),
    )
    parts_df = df.groupBy("key", "part").agg(roles).withColumn("outcomes", outcomes)
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "outcomes"))).alias(
        "parts"
    )
    result_df = parts_df.groupBy("key").agg(sorted_parts)
    result_df = result_df.withColumn(
        "end", F.aggregate("parts", make_acc(F.lit(0), F.lit(0)), apply_part)
    )
    end = F.col("end")
    return result_df.select(
        "key",
        F.size("parts").alias("n_parts"),
        (end.state != _REJECTED_STATE).alias("valid"),
        end.state.isin(*map(states.index, template.final_states)).alias("complete"),
        F.when(end.state == _REJECTED_STATE, end.n_accepted).alias("rejected_at"),
        F.explode("parts.part").alias("part"),
    )
