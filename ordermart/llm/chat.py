"""Render conversations as training text that is verified to parse back to the original turns.

A message containing the template's own markers could impersonate another role. Each turn is
therefore rendered, parsed and compared with its source at increasing escape levels until it
round-trips: no escaping, then control strings, then also anything resembling an escape sequence.
Text without conflicts is left unchanged. Everything runs in Spark SQL.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.columns import extract_span_texts, let, prefix_sums, span

VERBATIM, CONTROLS_ESCAPED, ALL_ESCAPED = range(3)


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template with the grammar ``(turn_start role role_end text turn_end)*``.

    Roles and texts must not contain these three markers or any ``reserved`` string. Occurrences are
    escaped by writing their first character as a numeric reference, such as ``&#60;`` for ``<``.
    """

    turn_start: str
    role_end: str
    turn_end: str
    reserved: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if any(re.match(r"\Z|[&#;0-9]", control) for control in self.controls):
            raise ValueError(
                "A control string must not be empty or start like part of an escape."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def render(self, role: Column, text: Column) -> Column:
        start, separator, end = map(F.lit, self.controls[:3])
        return F.concat(start, role, separator, text, end)

    def parse(self, formatted: Column) -> Column:
        """Return each turn's unescaped ``role`` and ``text``, or null if the input is malformed."""

        def parse_turns(markers: Column, parts: Column) -> Column:
            def take_every_third(offset: int) -> Column:
                return F.filter(parts, lambda _, i: i % 3 == offset)

            def unescape_turn(role: Column, text: Column) -> Column:
                return _turn_struct(self.unescape(role), self.unescape(text))

            turn_markers = F.array(*map(F.lit, self.controls[:3]))
            expected = F.flatten(
                F.array_repeat(turn_markers, (F.size(markers) / 3).cast("int"))
            )
            valid = (markers == expected) & F.forall(
                take_every_third(0), lambda gap: gap == ""
            )
            return F.when(
                valid,
                F.zip_with(take_every_third(1), take_every_third(2), unescape_turn),
            )

        control_pattern = "|".join(
            map(re.escape, sorted(self.controls, key=len, reverse=True))
        )
        markers = F.regexp_extract_all(formatted, F.lit(control_pattern), 0)
        return let(markers, F.split(formatted, control_pattern), body=parse_turns)

    def escape(self, content: Column, level: int) -> Column:
        if level >= ALL_ESCAPED:
            content = F.replace(content, F.lit("&#"), F.lit(_char_reference("&") + "#"))
        if level >= CONTROLS_ESCAPED:
            for control in self.controls:
                pattern = f"{re.escape(control[0])}(?={re.escape(control[1:])})"
                content = F.regexp_replace(
                    content, pattern, _char_reference(control[0])
                )
        return content

    def unescape(self, content: Column) -> Column:
        for char in [*dict.fromkeys(control[0] for control in self.controls), "&"]:
            content = F.replace(content, F.lit(_char_reference(char)), F.lit(char))
        return content


INSTRUCTION_TEMPLATE = ChatTemplate("[INST]", "[/INST]", "</s>", reserved=("<s>",))
HEADER_TEMPLATE = ChatTemplate(
    "<|im_start|>", "<|im_sep|>", "<|im_end|>", ("<|endoftext|>",)
)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    target_role: str = "assistant",
    segment_turns: int | None = None,
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``text``) into one row per ``conv_id``.

    Returns the ``formatted`` text, the ``loss_spans`` covering the messages of ``target_role``, and
    ``n_escaped``, the number of turns that needed escaping. Other input columns are ignored.

    Null roles and texts are treated as empty. Turns are sorted by number (nulls last), role and
    text; duplicates are kept. Rows with a null id form one conversation. Turns are escaped before
    the shuffle, so the only size limit is that a conversation fits in a single row.

    For longer ones, ``segment_turns`` yields one row per ``segment`` of that many turn numbers,
    which can run on separate tasks. Concatenated in order (nulls last), they give the same text.
    """
    keys = {"conv_id": F.col("conv_id")}
    if segment_turns is not None:
        if segment_turns < 1:
            raise ValueError("A segment has at least one turn.")
        keys["segment"] = F.floor(F.col("turn") / segment_turns)
    source_turn = _turn_struct(
        *(F.nvl(F.col(name), F.lit("")) for name in ("role", "text"))
    )
    entry = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        source_turn.alias("source"),
        let(source_turn, body=lambda t: _escape_minimally(t, template)).alias("safe"),
    )
    escaped_df = turns_df.select(
        *(key.alias(name) for name, key in keys.items()), entry.alias("entry")
    )
    grouped_df = escaped_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list("entry")).alias("entries")
    )

    source_turns = F.col("entries.source")
    escaped = F.col("entries.safe")
    rendered = F.transform(escaped, lambda t: template.render(t.role, t.text))

    def validate_round_trip(text: Column) -> Column:
        return F.when(template.parse(text) == source_turns, text).otherwise(
            _raise_ambiguous_template()
        )

    def get_loss_span(turn_entry: Column, end: Column) -> Column:
        text_end = end - len(template.turn_end)
        text_start = text_end - F.length(turn_entry.safe.text)
        return F.when(turn_entry.source.role == target_role, span(text_start, text_end))

    end_offsets = prefix_sums(F.transform(rendered, lambda text: F.length(text)))
    return grouped_df.select(
        *keys,
        let(F.array_join(rendered, ""), body=validate_round_trip).alias("formatted"),
        F.array_compact(F.zip_with("entries", end_offsets, get_loss_span)).alias(
            "loss_spans"
        ),
        F.size(F.filter(escaped, lambda t: t.level > VERBATIM))
        .cast("long")
        .alias("n_escaped"),
    )


def extract_loss_text(
    formatted: Column, spans: Column, template: ChatTemplate
) -> Column:
    """Return the text under the loss mask, unescaped and concatenated without a separator."""
    return F.array_join(
        F.transform(extract_span_texts(formatted, spans), template.unescape), ""
    )


def _escape_minimally(turn: Column, template: ChatTemplate) -> Column:
    """Escape a turn at the lowest ``level`` that round-trips through render and parse."""

    def keep_if_round_trips(candidate: Column) -> Column:
        parsed = template.parse(template.render(candidate.role, candidate.text))
        return F.when(parsed == F.array(turn), candidate)

    def try_escape(level: int) -> Column:
        escaped = _turn_struct(
            template.escape(turn.role, level), template.escape(turn.text, level)
        )
        return let(escaped.withField("level", F.lit(level)), body=keep_if_round_trips)

    return F.coalesce(
        *map(try_escape, (VERBATIM, CONTROLS_ESCAPED, ALL_ESCAPED)),
        _raise_ambiguous_template(),
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _char_reference(char: str) -> str:
    return f"&#{ord(char)};"


def _raise_ambiguous_template() -> Column:
    return F.raise_error("The chat template is ambiguous: its control strings overlap.")
