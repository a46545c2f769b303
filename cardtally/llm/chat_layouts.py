"""Normalise chat records with different layouts into canonical turns.

A record's fingerprint is a hash of its populated field paths, such as ``messages[].role``. It selects one of the
declared layouts, which maps those fields to roles and texts. A table may contain any mix of layouts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    map_from_arrays,
    nullif,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class FixedRoleTurn:
    """A turn with a fixed ``role`` whose text joins the non-empty ``paths`` with blank lines; omitted if all null."""

    role: str
    paths: Sequence[str]


@dataclass(frozen=True)
class MessageTurns:
    """Turns whose role is read from a field: one per record, or one per element for paths inside an array."""

    role_path: str
    text_path: str
    roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> Sequence[str]:
        """The role and text field paths."""
        return self.role_path, self.text_path


@dataclass(frozen=True)
class Layout:
    """Ordered turn definitions for records that populate some of the paths in ``parts`` and no other known path."""

    name: str
    parts: Sequence[FixedRoleTurn | MessageTurns]

    @property
    def paths(self) -> set[str]:
        """All field paths read by this layout."""
        return {path for part in self.parts for path in part.paths}


_SYSTEM = FixedRoleTurn("system", ["system"])

# Common chat dataset layouts. If several match a record, the first takes precedence.
LAYOUTS = (
    Layout("turn", [MessageTurns("role", "text")]),
    Layout(
        "messages", [_SYSTEM, MessageTurns("messages[].role", "messages[].content")]
    ),
    Layout(
        "dialogue",
        [
            _SYSTEM,
            MessageTurns(
                "conversations[].from",
                "conversations[].value",
                {"human": "user", "gpt": "assistant"},
            ),
        ],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM,
            FixedRoleTurn("user", ["instruction", "input"]),
            FixedRoleTurn("assistant", ["output"]),
        ],
    ),
    Layout(
        "prompt",
        [
            _SYSTEM,
            FixedRoleTurn("user", ["prompt"]),
            FixedRoleTurn("assistant", ["completion", "response"]),
        ],
    ),
    Layout(
        "question",
        [
            _SYSTEM,
            FixedRoleTurn("user", ["context", "question"]),
            FixedRoleTurn("assistant", ["answer"]),
        ],
    ),
)


def normalise_turns(
    df: DataFrame,
    id_column: str = "conv_id",
    order_column: str | None = None,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Explode chat records into one row per turn.

    The output has ``conv_id``, the record's ``position``, the turn's ``step`` within that record, ``role``,
    ``text`` and ``layout``.

    A conversation may be one record, or several ordered by ``order_column``. Null message roles and texts become
    empty strings. A record with no known path populated falls back to the fingerprint of the table schema, and
    then to a single empty turn. A record that mixes paths from different layouts has a null ``layout`` and yields
    no turns; use ``detect_layout`` to find those. Fields not referenced by any layout are ignored.
    """
    reader = _PathReader(df.schema, layouts)
    position = col(order_column) if order_column else lit(0)
    tagged_df = df.select(
        col(id_column).alias("_id"), position.alias("_position"), *reader.roots
    )
    tagged_df = tagged_df.withColumn("_layout", reader.layout_name())
    turns = lit(None).cast(_TURNS_SCHEMA)
    for layout in layouts:
        turns = when(
            col("_layout") == layout.name, concat(*map(reader.turns, layout.parts))
        ).otherwise(turns)
    exploded_df = tagged_df.select(
        "_id", "_position", "_layout", posexplode(turns).alias("step", "turn")
    )
    flattened_df = exploded_df.select(
        "_id", "_position", "step", "turn.role", "turn.text", "_layout"
    )
    return flattened_df.toDF("conv_id", "position", "step", "role", "text", "layout")


def detect_layout(df: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Add each record's ``fingerprint`` and ``layout`` name, which is null if no layout matches."""
    reader = _PathReader(df.schema, layouts)
    return df.withColumns(
        {"fingerprint": reader.fingerprint(), "layout": reader.layout_name()}
    )


def field_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    """Yield the path of every string field in a schema, using ``[]`` for arrays and ``.`` for nested fields."""
    if isinstance(data_type, StructType):
        for child in data_type:
            yield from field_paths(
                child.dataType, f"{prefix}.{child.name}" if prefix else child.name
            )
    elif isinstance(data_type, ArrayType):
        yield from field_paths(data_type.elementType, f"{prefix}[]")
    elif isinstance(data_type, StringType):
        yield prefix


class _PathReader:
    """Builds column expressions for the schema paths referenced by any layout."""

    def __init__(self, schema: StructType, layouts: Sequence[Layout]) -> None:
        self._layouts = layouts
        self._paths = sorted(
            set(field_paths(schema))
            & {path for layout in layouts for path in layout.paths}
        )
        self.roots = sorted(
            {path.replace("[]", "").partition(".")[0] for path in self._paths}
        )

    def fingerprint(self) -> Column:
        """Hash a record's populated paths. A path inside an array counts as populated if the array is not null."""
        return _hash_paths(
            [
                when(col(path.partition("[]")[0]).isNotNull(), path)
                for path in self._paths
            ]
        )

    def layout_name(self) -> Column:
        """Look up the layout name by the record's fingerprint."""
        lookup = {}
        for layout in self._layouts:
            available_paths = [path for path in self._paths if path in layout.paths]
            for subset_size in range(1, len(available_paths) + 1):
                for subset in combinations(available_paths, subset_size):
                    lookup.setdefault(subset, layout.name)
        lookup[()] = lookup.get(tuple(self._paths), self._layouts[0].name)
        fingerprints = array(
            *(_hash_paths([lit(path) for path in subset]) for subset in lookup)
        )
        return try_element_at(
            map_from_arrays(fingerprints, lit(list(lookup.values()))),
            self.fingerprint(),
        )

    def turns(self, part: FixedRoleTurn | MessageTurns) -> Column:
        """Extract a record's array of turns for one part of a layout."""
        if isinstance(part, FixedRoleTurn):
            values = [self._value(path) for path in part.paths]
            text = concat_ws("\n\n", *(nullif(value, lit("")) for value in values))
            turns = when(
                coalesce(*values).isNotNull(),
                array(_build_turn(lit(part.role), text, {})),
            )
        elif "[]" not in part.role_path:
            turns = array(_build_turn(*map(self._value, part.paths), part.roles))
        elif set(part.paths).isdisjoint(self._paths):
            turns = lit(None)
        else:
            turns = transform(
                part.role_path.partition("[]")[0],
                lambda message: _build_turn(
                    *(self._value(path, message) for path in part.paths), part.roles
                ),
            )
        return coalesce(turns.cast(_TURNS_SCHEMA), array().cast(_TURNS_SCHEMA))

    def _value(self, path: str, element: Column | None = None) -> Column:
        if path not in self._paths:
            return lit(None).cast("string")
        if element is None:
            return col(path)
        for name in path.partition("[].")[2].split("."):
            element = element[name]
        return element


def _hash_paths(paths: Sequence[Column]) -> Column:
    return xxhash64(concat_ws("\n", *paths))


def _build_turn(role: Column, text: Column, role_mapping: Mapping[str, str]) -> Column:
    mapped = (
        when(role == alias, canonical) for alias, canonical in role_mapping.items()
    )
    return struct(
        coalesce(*mapped, role, lit("")).alias("role"),
        coalesce(text, lit("")).alias("text"),
    )
