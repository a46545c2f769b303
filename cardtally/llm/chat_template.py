"""Format canonical turns as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    char_length,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    octet_length,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``opening``, role, newline, text, ``closing`` and newline.

    In roles and texts, a backslash is escaped as ``\\b``, ``opening`` as ``\\o`` and ``closing`` as ``\\c``; in
    roles, a newline is also escaped as ``\\n``. Escaping is reversible and prevents text from injecting a turn.
    The two markers must not overlap themselves or each other.
    """

    opening: str = "### "
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        for marker in (self.opening, self.closing):
            if not marker or marker[0].isalpha() or "\\" in marker or "\n" in marker:
                raise ValueError(
                    f"a marker must begin with a sign and hold no backslash or line feed: {marker!r}"
                )

    def escape(self, text: Column) -> Column:
        """Escape backslashes and turn markers in ``text``."""
        return _replace(text, self._escapes[:-1])

    def unescape(self, text: Column) -> Column:
        """Restore an escaped role or text to its original value."""
        return _replace(
            text, [(escaped, raw) for raw, escaped in reversed(self._escapes)]
        )

    def header(self, role: Column) -> Column:
        """Build a turn header from the opening marker, the escaped role and a newline."""
        return concat(lit(self.opening), _replace(role, self._escapes), lit("\n"))

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""

        def parse_turn(turn: Column) -> Column:
            role, text = (
                split(substr(turn, lit(len(self.opening) + 1)), "\n", 2)[i]
                for i in (0, 1)
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, f"\\Q{self.closing}\\E\n"), ""), parse_turn
        )

    def read_loss_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Return an array of the unescaped texts covered by ``loss_spans``."""

        def extract_spans(data: Column) -> Column:
            return transform(
                loss_spans,
                lambda span: self.unescape(
                    substr(data, span["byte_start"] + 1, span["byte_length"]).cast(
                        "string"
                    )
                ),
            )

        # Wrap the text in a single-element array so that it is cast to binary once rather than once per span.
        return transform(array(formatted.cast("binary")), extract_spans)[0]

    @property
    def _escapes(self) -> list[tuple[str, str]]:
        return [
            ("\\", "\\b"),
            (self.opening, "\\o"),
            (self.closing, "\\c"),
            ("\n", "\\n"),
        ]


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format each canonical turn as a ``header`` and escaped ``body``, setting ``in_loss`` for ``loss_roles``."""
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    formatted_columns = template.header(role).alias("header"), template.escape(
        text
    ).alias("body")
    return turns.select(
        "conv_id",
        "position",
        "step",
        *formatted_columns,
        role.isin(*loss_roles).alias("in_loss"),
    )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    positions_per_part: int | None = None,
) -> DataFrame:
    """Aggregate canonical turns into training examples: ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    The spans cover only the texts of ``loss_roles``. Each has a zero-based ``start`` and a ``length`` in code
    points, plus their byte equivalents. Each example is a single value built in one task, by default from a whole
    conversation. Set ``positions_per_part`` to split very long conversations across tasks by position range.

    Null positions sort last, ties are broken by role and text, and duplicates are kept. Null roles and texts become
    empty strings, and turns with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    part = (
        expr(f"position DIV {positions_per_part}")
        if positions_per_part
        else lit(0).cast("long")
    )
    sort_key = struct(
        col("position").isNull().alias("last"),
        "position",
        "step",
        "header",
        "body",
        "in_loss",
    )
    formatted_df = format_turns(turns, template, loss_roles).select(
        "conv_id", part.alias("part"), sort_key.alias("turn")
    )
    suffix = f"{template.closing}\n"
    running_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    span_fields = []
    for prefix, length_fn in (("", char_length), ("byte_", octet_length)):
        length_after_header = length_fn("turn.body") + length_fn(lit(suffix))
        start = (
            F.sum(length_fn("turn.header") + length_after_header).over(running_window)
            - length_after_header
        )
        span_fields += [
            start.cast("int").alias(f"{prefix}start"),
            length_fn("turn.body").alias(f"{prefix}length"),
        ]
    spans_df = formatted_df.withColumn("span", struct(*span_fields))

    rendered_turn = struct(
        "span.start", concat("turn.header", "turn.body", lit(suffix)).alias("text")
    )
    return spans_df.groupBy("conv_id", "part").agg(
        array_join(sort_array(collect_list(rendered_turn))["text"], "").alias(
            "formatted"
        ),
        sort_array(collect_list(when(col("turn.in_loss"), col("span")))).alias(
            "loss_spans"
        ),
    )


def _replace(text: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text
