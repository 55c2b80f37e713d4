"""Normalize JSON chat records of mixed layouts into canonical turns using only built-in functions.

A record's schema is fingerprinted by hashing the paths of its nested fields. Each distinct
fingerprint is matched with a declared layout once, and the fingerprint then selects the conversion.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlens.operators.joins import hot_key_join
from flatlens.operators.membership import might_contain
from flatlens.sources.storage import materialize

TURNS_SCHEMA = "array<struct<role: string, text: string>>"

# Field paths are truncated at this nesting depth. An array counts as a level.
MAX_PATH_DEPTH = 5

MAX_TURNS_PER_PART = 256


@dataclass(frozen=True)
class FieldMapping:
    """Maps the field at ``path``, plus any non-empty ``more`` fields, to one turn of ``role``."""

    role: str
    path: str
    more: tuple[str, ...] = ()
    optional: bool = False

    def required_paths(self) -> list[str]:
        """Return the paths that a record must have for this mapping to apply."""
        return [] if self.optional else [self.path]

    def turns(self, record: Column) -> Column:
        """Return a single-turn array, or an empty one if the field is optional and null."""
        parts = [
            F.nullif(_get_variant_string(record, path), F.lit(""))
            for path in (self.path, *self.more)
        ]
        turn = F.array(_make_turn(F.lit(self.role), F.concat_ws("\n\n", *parts)))
        is_absent = (
            F.lit(self.optional) & _get_variant_string(record, self.path).isNull()
        )
        return F.when(is_absent, F.array().cast(TURNS_SCHEMA)).otherwise(turn)


@dataclass(frozen=True)
class MessageArrayMapping:
    """Maps each element of the array at ``path`` to a turn, translating roles via ``renamed``.

    The field named by ``text`` holds a string, or an array of parts that each have a ``text``.
    """

    path: str
    role: str
    text: str
    renamed: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> list[str]:
        """Return the paths that a record must have for this mapping to apply."""
        return [f"{self.path}[].{self.role}"]

    def turns(self, record: Column) -> Column:
        """Return the turns in array order."""

        def message_to_turn(message: Column) -> Column:
            role = _get_variant_string(message, self.role)
            role_cases = (F.when(role == old, new) for old, new in self.renamed.items())
            parts = F.transform(
                _get_variant_array(message, self.text),
                lambda part: _get_variant_string(part, "text"),
            )
            text = F.coalesce(
                F.array_join(parts, ""), _get_variant_string(message, self.text)
            )
            return _make_turn(F.coalesce(*role_cases, role), text)

        return F.transform(_get_variant_array(record, self.path), message_to_turn)


Layouts = Mapping[str, Sequence[FieldMapping | MessageArrayMapping]]

_SYSTEM_MAPPING = FieldMapping("system", "system", optional=True)

LAYOUTS: Layouts = {
    "messages": (_SYSTEM_MAPPING, MessageArrayMapping("messages", "role", "content")),
    "conversations": (
        _SYSTEM_MAPPING,
        MessageArrayMapping(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
    "dialogue": (
        _SYSTEM_MAPPING,
        MessageArrayMapping("dialogue.turns", "speaker.role", "utterance"),
    ),
    "instruction": (
        _SYSTEM_MAPPING,
        FieldMapping("user", "instruction", more=("input",)),
        FieldMapping("assistant", "output"),
    ),
    "prompt": (
        _SYSTEM_MAPPING,
        FieldMapping("user", "prompt"),
        FieldMapping("assistant", "completion"),
    ),
    "question": (
        _SYSTEM_MAPPING,
        FieldMapping("user", "question"),
        FieldMapping("assistant", "answer"),
    ),
}


def field_paths(record: Column) -> Column:
    """Return the sorted, distinct leaf paths of a variant, such as ``messages[].role``."""

    def make_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        entries = F.map_entries(parent.value.try_cast("map<string, variant>"))
        elements = parent.value.try_cast("array<variant>")
        return F.coalesce(
            F.transform(
                entries,
                lambda kv: make_node(F.concat_ws(".", parent.path, kv.key), kv.value),
            ),
            F.transform(
                elements,
                lambda e: make_node(F.concat_ws("", parent.path, F.lit("[]")), e),
            ),
            F.array(make_node(parent.path, F.lit(None).cast("variant"))),
        )

    nodes = F.array(make_node(F.lit(None).cast("string"), record))
    for _ in range(MAX_PATH_DEPTH):
        nodes = F.flatten(F.transform(nodes, expand_node))
    return F.array_sort(F.array_distinct(F.array_compact(nodes.getField("path"))))


def build_schema_catalog(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Return ``fingerprint``, ``paths``, ``n_records`` and ``layout`` for each distinct schema.

    ``layout`` is the first layout whose required paths are all present, or null if none matches.
    """
    paths = F.col("paths")

    def has_required_paths(
        mappings: Sequence[FieldMapping | MessageArrayMapping],
    ) -> Column:
        required = F.lit(
            [path for mapping in mappings for path in mapping.required_paths()]
        )
        return F.size(F.array_except(required.cast("array<string>"), paths)) == 0

    layout = F.coalesce(
        *(
            F.when(has_required_paths(mappings), name)
            for name, mappings in layouts.items()
        )
    )
    schemas = records.select(field_paths(F.try_parse_json("record")).alias("paths"))
    schema_counts = schemas.groupBy("paths").agg(F.count("*").alias("n_records"))
    return schema_counts.select(
        F.xxhash64(paths).alias("fingerprint"), "*", layout.alias("layout")
    )


def normalize_turns(
    records: DataFrame, layouts: Layouts = LAYOUTS, keys: Sequence[str] = ("conv_id",)
) -> DataFrame:
    """Parse each ``record`` and return the ``keys``, ``fingerprint``, ``layout`` and ``turns``.

    Emits one row per input row, including duplicates. A null role or text becomes an empty string.
    Records that are null, are invalid JSON or match no layout get null ``layout`` and ``turns``;
    use ``build_schema_catalog`` to inspect their schemas. Records are not shuffled as long as the
    catalog is small.
    """
    layout_lookup = materialize(
        build_schema_catalog(records, layouts).select("fingerprint", "layout")
    )
    parsed = records.select(*keys, F.try_parse_json("record").alias("record"))
    record = F.col("record")
    fingerprinted = parsed.withColumn("fingerprint", F.xxhash64(field_paths(record)))
    conversions = (
        F.when(
            F.col("layout") == name,
            F.concat(*(mapping.turns(record) for mapping in mappings)),
        )
        for name, mappings in layouts.items()
    )
    salted = fingerprinted.withColumn("_spread", F.xxhash64(*keys))
    joined = hot_key_join(salted, layout_lookup, ["fingerprint"], spread_by="_spread")
    return joined.select(
        *keys, "fingerprint", "layout", F.coalesce(*conversions).alias("turns")
    )


def collect_turns(df: DataFrame, keys: Sequence[str] = ("conv_id",)) -> DataFrame:
    """Group rows of ``turn``, ``role`` and ``text`` by ``keys`` into an ordered ``turns`` array.

    Null turn numbers sort last, ties are broken by role and then text, and duplicates are kept. A
    null role or text becomes an empty string. For arbitrarily long conversations, use
    ``collect_turn_parts``.
    """
    turn = _make_turn(F.col("role"), F.col("text")).alias("said")
    entries = F.collect_list(F.struct(F.isnull("turn").alias("unplaced"), "turn", turn))
    return df.groupBy(*keys).agg(F.sort_array(entries).said.alias("turns"))


def collect_turn_parts(
    df: DataFrame, part_turns: int = MAX_TURNS_PER_PART
) -> DataFrame:
    """Like ``collect_turns``, but with at most ``part_turns`` turns per ``conv_id`` and ``part``.

    ``part`` is increasing but not consecutive within a conversation, and null if the conversation
    was not split. Long conversations are range-partitioned and sorted across tasks, so rows with
    tied or null turn numbers are split too.
    """
    long_ids = (
        df.groupBy("conv_id")
        .count()
        .filter(F.col("count") > part_turns)
        .select("conv_id")
    )
    should_split = might_contain(long_ids, "conv_id")
    turn = _make_turn(F.col("role"), F.col("text"))
    rows_to_split = df.filter(should_split).select("conv_id", "turn", "role", "text")
    sort_keys = "conv_id", F.asc_nulls_last("turn"), turn.role, turn.text
    sorted_rows = rows_to_split.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    part_id = F.call_function("div", F.monotonically_increasing_id(), F.lit(part_turns))
    parts = collect_turns(
        materialize(sorted_rows.withColumn("part", part_id)), ("conv_id", "part")
    )
    return parts.unionByName(
        collect_turns(df.filter(~should_split)), allowMissingColumns=True
    )


def _get_variant_string(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "string")


def _get_variant_array(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "array<variant>")


def _make_turn(role: Column, text: Column) -> Column:
    empty = F.lit("")
    return F.struct(
        F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text")
    )
