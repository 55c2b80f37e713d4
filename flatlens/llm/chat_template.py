"""Format turns as training text with a loss mask and parse it back, using only built-ins."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Seeking to a code point scans the string from the start, so long texts are read in chunks.
_CHUNK_SIZE = 1024

_DEFAULT_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that start a conversation and delimit each role's turns.

    A role missing from ``markers`` is written between the first two strings of ``other``, and its
    turn ends with the third. Text is escaped by doubling backslashes and inserting a backslash
    after the first character of every control string, so content is never mistaken for a marker
    and escaping is reversible.
    """

    opening: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=_DEFAULT_MARKERS.copy
    )
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[END]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self._controls()}
        if "\\" in first_chars or any(
            len(control) < 2 or set(control[1:]) & {*first_chars, "\\"}
            for control in self._controls()
        ):
            raise ValueError(
                "Control strings need two or more characters, no backslash, and first characters "
                "that occur nowhere else in them"
            )

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in ``text``."""
        control_patterns = (
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self._controls()
        )
        return F.regexp_replace(text, "|".join([r"\\", *control_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def segments(self, turn: Column) -> Column:
        """Render a turn as a struct of ``head``, ``body``, ``tail`` and a ``trained`` flag."""
        role_open, role_close, turn_end = map(F.lit, self.other)
        head = F.concat(role_open, self.escape(turn.role), role_close)
        tail = turn_end
        for role, (opener, closer) in self.markers.items():
            head = F.when(turn.role == role, opener).otherwise(head)
            tail = F.when(turn.role == role, closer).otherwise(tail)
        return F.struct(
            head.alias("head"),
            self.escape(turn.text).alias("body"),
            tail.alias("tail"),
            turn.role.isin(*self.trained_roles).alias("trained"),
        )

    def parse(self, text: Column) -> Column:
        """Parse formatted text back into turns."""
        role_open, role_close, turn_end = map(re.escape, self.other)
        heads = [re.escape(opener) for opener, _ in self.markers.values()]
        tails = [re.escape(closer) for _, closer in self.markers.values()]
        fallback_head = f"{role_open}(.*?){role_close}"
        pattern = F.lit(
            f"(?s)({'|'.join([*heads, fallback_head])})(.*?)(?:{'|'.join([*tails, turn_end])})"
        )

        def parse_turn(head: Column, body: Column) -> Column:
            role_cases = (
                F.when(head == opener, role)
                for role, (opener, _) in self.markers.items()
            )
            role = F.coalesce(
                *role_cases,
                self.unescape(F.regexp_extract(head, f"(?s){fallback_head}", 1)),
            )
            return F.struct(role.alias("role"), self.unescape(body).alias("text"))

        captures = (F.regexp_extract_all(text, pattern, group) for group in (1, 3))
        return F.zip_with(*captures, parse_turn)

    def trained_text(self, text: Column, loss_spans: Column) -> Column:
        """Return the text covered by the loss mask, concatenated and unescaped."""

        def concat_spans(chunks: Column) -> Column:
            def extract_span(span: Column) -> Column:
                first_chunk = F.floor(span.start / _CHUNK_SIZE) + 1
                n_chunks = F.floor(span.length / _CHUNK_SIZE) + 2
                chunk_text = F.array_join(
                    F.slice(chunks, first_chunk.cast("int"), n_chunks.cast("int")), ""
                )
                return chunk_text.substr(span.start % _CHUNK_SIZE + 1, span.length)

            return F.array_join(F.transform(loss_spans, extract_span), "")

        # Pass the chunks as a lambda argument so the text is split once rather than once per span.
        wrapped_chunks = F.array(
            F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_SIZE}}}+"), 0)
        )
        return self.unescape(F.transform(wrapped_chunks, concat_spans)[0])

    def _controls(self) -> list[str]:
        return [
            self.opening,
            *self.other,
            *(m for pair in self.markers.values() for m in pair),
        ]


def format_chats(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Replace ``turns`` with the formatted ``text`` and its ``loss_spans``, keeping other columns.

    Each turn of a trained role gets a span covering its text, excluding markers. Spans have a
    zero-based ``start`` and a ``length``, both in code points. Null ``turns`` produce nulls, and an
    empty array produces only the opening string.
    """

    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc.place + F.length(segment.head)
        length = F.length(segment.body)
        span = F.struct(start.alias("start"), length.alias("length"))
        spans = F.when(segment.trained, F.array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        next_offset = start + length + F.length(segment.tail)
        return F.struct(next_offset.alias("place"), spans.alias("spans"))

    empty_spans = (
        F.array().cast("array<struct<start: int, length: int>>").alias("spans")
    )
    initial_state = F.struct(F.lit(len(template.opening)).alias("place"), empty_spans)
    segmented = chats.withColumn(
        "turns", F.transform("turns", lambda t: template.segments(t))
    )
    rendered_turns = F.transform("turns", lambda s: F.concat(s.head, s.body, s.tail))
    output_columns = {
        "text": F.concat(F.lit(template.opening), F.array_join(rendered_turns, "")),
        "loss_spans": F.aggregate("turns", initial_state, accumulate_spans).spans,
    }
    return segmented.withColumns(output_columns).drop("turns")


def concat_parts(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Concatenate formatted parts into one ``text`` and ``loss_spans`` per ``conv_id``.

    Each part's spans are shifted by the total length of the preceding parts. Rows with a null
    ``part`` are already complete conversations and are not shuffled.
    """
    is_unsplit = F.isnull("part")
    body = F.substr("text", F.lit(len(template.opening) + 1))
    window = Window.partitionBy("conv_id").orderBy("part")
    preceding_length = F.sum(F.length("text")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    parts = formatted.filter(~is_unsplit).withColumn("text", body)
    with_offsets = parts.withColumn(
        "shift", F.coalesce(preceding_length, F.lit(0)).cast("int")
    )
    spans = F.transform(
        "loss_spans", lambda s: s.withField("start", s.start + F.col("shift"))
    )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("part", "text", spans.alias("spans")))
    )
    grouped = with_offsets.groupBy("conv_id").agg(sorted_parts.alias("parts"))
    text = F.concat(F.lit(template.opening), F.array_join("parts.text", ""))
    concatenated = grouped.select("conv_id", text, F.flatten("parts.spans"))
    return (
        formatted.filter(is_unsplit)
        .select("conv_id", "text", "loss_spans")
        .union(concatenated)
    )


def audit_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each ``conv_id``'s formatted text and return sizes and SHA-256 digests of the result.

    ``turns_sha256`` covers every role and text, each followed by a line feed, and ``loss_sha256``
    covers the text in the loss mask. Both can be recomputed from the source to verify a lossless
    round trip.
    """
    text = F.col("text")
    parsed = formatted.select(
        "conv_id",
        template.parse(text).alias("turns"),
        template.trained_text(text, F.col("loss_spans")).alias("trained"),
        F.length(text).cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
    )
    return parsed.select(
        "conv_id",
        F.array_size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
