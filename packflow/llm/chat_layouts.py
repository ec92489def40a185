"""Normalise chat records from different layouts to a list of turns, using only Spark built-ins.

Each record's nested field paths are extracted, such as ``messages[].role``. Paths declared by any
layout are hashed into a schema fingerprint, which selects the layout's mapping. Other fields, field
order and values do not affect it. Supporting a new layout only requires declaring it.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import chain, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    expr,
    flatten,
    format_string,
    from_json,
    get,
    lit,
    map_entries,
    nullif,
    octet_length,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)
from pyspark.sql.types import StringType, VariantType

from packflow.llm.corpus import let, text_or_empty, with_struct_fields
from packflow.operators.ordered import row_number, scan_groups

# Spark's JSON parser rejects strings with millions of characters, so they are decoded separately.
_LONG_STRING_BYTES = 1 << 20
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_STRETCH = r'(?:[^"\\]{1,4096}+|\\u[dD][89abAB]..\\u....|\\u....|\\.){1,256}+'


@dataclass(frozen=True)
class FieldTurnRule:
    """Maps the field at ``path``, plus any non-empty ``more`` fields, to one fixed-role turn.

    An ``optional`` turn is omitted if its text is missing or empty.
    """

    role: str
    path: str
    more: tuple[str, ...] = ()
    optional: bool = False

    def shapes(self) -> Iterator[set[str]]:
        """Yield each set of field paths that matches this rule."""
        paths = [(path, None) for path in self.more]
        choices = product((self.path, None) if self.optional else (self.path,), *paths)
        return (set(filter(None, choice)) for choice in choices)

    def turns(self, record: Column) -> Column:
        parts = (
            nullif(_read(record, path), lit("")) for path in (self.path, *self.more)
        )
        turns = array(_turn(lit(self.role), concat_ws("\n\n", *parts)))
        return F.filter(turns, lambda turn: turn.text != "") if self.optional else turns


@dataclass(frozen=True)
class MessageListRule:
    """Maps an array of messages, each with a role field and a text field, to turns.

    If ``part`` is set, the text may also be an array of content parts, each read from that field.
    """

    path: str
    role: str
    text: str
    part: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)

    def shapes(self) -> Iterator[set[str]]:
        """Yield each set of field paths that matches this rule, allowing for an empty array."""
        role_path = f"{self.path}[].{self.role}"
        text_path = f"{self.path}[].{self.text}"
        yield from ({self.path}, {self.path, role_path, text_path})
        if self.part:
            yield {self.path, role_path, text_path, f"{text_path}[].{self.part}"}

    def turns(self, record: Column) -> Column:
        messages = coalesce(_read(record, self.path, "array<variant>"), array())
        return transform(messages, lambda message: self._turn(message))

    def _turn(self, message: Column) -> Column:
        role = _read(message, self.role)
        text = _read(message, self.text)
        if self.part:
            parts = _read(message, self.text, "array<variant>")
            joined = array_join(
                transform(parts, lambda part: _read(part, self.part)), ""
            )
            text = coalesce(joined, text)
        return _turn(coalesce(_lookup(self.aliases, role), role), text)


@dataclass(frozen=True)
class ChatLayout:
    """Ordered rules for extracting a record's turns, plus fields from other layouts to ignore."""

    name: str
    rules: tuple[FieldTurnRule | MessageListRule, ...]
    ignored: tuple[str, ...] = ()

    def shapes(self) -> Iterator[set[str]]:
        """Yield each set of known field paths that identifies this layout."""
        optional_paths = [(set(), {path}) for path in self.ignored]
        choices = product(*(rule.shapes() for rule in self.rules), *optional_paths)
        return (set().union(*choice) for choice in choices)


_SYSTEM = FieldTurnRule("system", "system", optional=True)

# Common layouts of public instruction and chat datasets.
LAYOUTS = (
    ChatLayout(
        "messages",
        (_SYSTEM, MessageListRule("messages", "role", "content", "text")),
        ("prompt",),
    ),
    ChatLayout("turns", (MessageListRule("turns", "role", "text"),)),
    ChatLayout(
        "speakers",
        (
            _SYSTEM,
            MessageListRule(
                "conversations",
                "from",
                "value",
                None,
                {"human": "user", "gpt": "assistant"},
            ),
        ),
    ),
    ChatLayout(
        "instruction",
        (
            _SYSTEM,
            FieldTurnRule("user", "instruction", ("input",)),
            FieldTurnRule("assistant", "output"),
        ),
    ),
    ChatLayout(
        "instruction_response",
        (
            _SYSTEM,
            FieldTurnRule("user", "instruction", ("context",)),
            FieldTurnRule("assistant", "response"),
        ),
    ),
    ChatLayout(
        "completion",
        (
            _SYSTEM,
            FieldTurnRule("user", "prompt"),
            FieldTurnRule("assistant", "completion"),
        ),
    ),
    ChatLayout(
        "response",
        (
            _SYSTEM,
            FieldTurnRule("user", "prompt"),
            FieldTurnRule("assistant", "response"),
        ),
    ),
    ChatLayout(
        "question",
        (
            _SYSTEM,
            FieldTurnRule("user", "question"),
            FieldTurnRule("assistant", "answer"),
        ),
    ),
)


def normalise_turns(
    df: DataFrame, column: str = "record", layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Add each record's ``field_paths``, ``schema_fingerprint``, ``layout`` and ``turns``.

    Records may be JSON strings, variants or structs, and one DataFrame may mix layouts. Each turn
    has a ``role`` and a ``text``, with nulls replaced by empty strings. If layouts share a
    fingerprint, the first takes precedence. Null, malformed and unrecognised records are kept with
    a null layout and null turns; their paths, listed to the depth of the deepest layout, show what
    a new layout should declare. Texts may be any length. Rows are converted without a shuffle.
    """
    shapes = [
        (shape, layout.name)
        for layout in reversed(layouts)
        for shape in layout.shapes()
    ]
    known_paths = sorted(set().union(*(shape for shape, _ in shapes)))
    max_depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)
    layout_names = {
        sha256("\n".join(sorted(shape)).encode()).hexdigest(): name
        for shape, name in shapes
    }

    def normalise_record(record: Column) -> Column:
        def match_layout(paths: Column) -> Column:
            digest = sha2(
                array_join(array_intersect(paths, lit(known_paths)), "\n"), 256
            )
            return let(
                digest, lambda fingerprint: apply_layout(record, paths, fingerprint)
            )

        return let(field_paths(record, max_depth), match_layout)

    def apply_layout(record: Column, paths: Column, fingerprint: Column) -> Column:
        name = _lookup(layout_names, fingerprint)
        turns = (
            when(
                name == layout.name,
                concat(*(rule.turns(record) for rule in layout.rules)),
            )
            for layout in layouts
        )
        return struct(
            paths.alias("field_paths"),
            fingerprint.alias("schema_fingerprint"),
            name.alias("layout"),
            coalesce(*turns).alias("turns"),
        )

    data_type, record = df.schema[column].dataType, col(column)
    if isinstance(data_type, VariantType):
        return with_struct_fields(df, normalise_record(record))
    if not isinstance(data_type, StringType):
        record = to_json(record, {"ignoreNullFields": "false"})
    return with_struct_fields(
        df, let(record, lambda text: _parse_json_record(text, normalise_record))
    )


def group_conversation_turns(df: DataFrame, max_turns: int = 1024) -> DataFrame:
    """Group ``conv_id``, ``turn``, ``role`` and ``text`` rows into a ``record`` per conversation.

    Conversations longer than ``max_turns`` are split into records with a zero-based ``part``, so
    none is too large for a task. Concatenating their formatted texts in order gives the full text.

    Turns are ordered by number, nulls last, with ties broken by role and text. Duplicate rows are
    kept as duplicate turns. Rows with a null ``conv_id`` are dropped.
    """
    content = _turn(col("role"), col("text")).alias("content")
    turns_df = df.filter("conv_id is not null").select("conv_id", "turn", content)
    numbered_df = scan_groups(
        turns_df, ["conv_id"], ["turn", "content"], place=row_number()
    )
    grouped = numbered_df.groupBy(
        "conv_id", expr(f"(place - 1) div {max_turns}").alias("part")
    )
    sorted_turns = sort_array(collect_list(struct("place", "content")))
    return grouped.agg(struct(sorted_turns["content"].alias("turns")).alias("record"))


def field_paths(record: Column, max_depth: int) -> Column:
    """Return a variant's sorted field paths up to ``max_depth``; ``[]`` denotes array elements."""

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        fields = map_entries(try_variant_get(parent.value, "$", "map<string, variant>"))
        items = try_variant_get(parent.value, "$", "array<variant>")
        return coalesce(
            transform(
                fields,
                lambda entry: make_node(
                    concat_ws(".", parent.path, entry.key), entry.value
                ),
            ),
            transform(
                items, lambda item: make_node(concat(parent.path, lit("[]")), item)
            ),
            array(),
        )

    def expand_level(acc: Column, _: Column) -> Column:
        return let(
            flatten(transform(acc.level, get_children)),
            lambda level: make_state(level, array_union(acc.paths, level.path)),
        )

    def make_state(level: Column, paths: Column) -> Column:
        schema = "struct<level: array<struct<path: string, value: variant>>, paths: array<string>>"
        return struct(level, paths).cast(schema)

    initial_state = make_state(array(make_node(lit(None), record)), array())
    paths = aggregate(lit([0] * max_depth), initial_state, expand_level).paths
    return sort_array(F.filter(paths, lambda path: ~path.endswith("[]")))


def _parse_json_record(
    text: Column, normalise_record: Callable[[Column], Column]
) -> Column:
    """Parse and normalise a JSON record, using placeholders for very long strings.

    A placeholder is the string's index between two copies of the record's own hash, which cannot
    occur in its text. The original strings are restored in the resulting turns.
    """
    is_long = octet_length(text) > _LONG_STRING_BYTES
    strings = regexp_extract_all(text, lit(_JSON_STRING), 0).alias("strings")

    def parse(extracted: Column) -> Column:
        def mask_long_string(string: Column, index: Column) -> Column:
            placeholder = format_string('"%1$s%2$d%1$s"', extracted.mark, index)
            return when(
                octet_length(string) > _LONG_STRING_BYTES, placeholder
            ).otherwise(string)

        def restore_piece(piece: Column, index: Column) -> Column:
            string = get(extracted.strings, piece.try_cast("int"))
            return when(index % 2 == 0, piece).otherwise(_decode_json_string(string))

        def restore_turn(turn: Column) -> Column:
            split_fields = (
                split(value, extracted.mark) for value in (turn.role, turn.text)
            )
            restored = _turn(
                *(
                    array_join(transform(pieces, restore_piece), "")
                    for pieces in split_fields
                )
            )
            return when(is_long, restored).otherwise(turn)

        parts = zip_with(
            split(text, _JSON_STRING),
            transform(extracted.strings, mask_long_string),
            lambda prefix, string: concat_ws("", prefix, string),
        )
        record = try_parse_json(when(is_long, array_join(parts, "")).otherwise(text))
        return let(
            let(record, normalise_record),
            lambda result: result.withField(
                "turns", transform(result.turns, restore_turn)
            ),
        )

    return let(when(is_long, struct(strings, sha2(text, 256).alias("mark"))), parse)


def _decode_json_string(string: Column) -> Column:
    """Decode a JSON string of any length in chunks that never split an escape sequence."""
    chunks = array_join(regexp_extract_all(string, lit(_JSON_STRETCH), 0), '","')
    return array_join(from_json(format_string('["%s"]', chunks), "array<string>"), "")


def _read(value: Column, path: str, data_type: str = "string") -> Column:
    return try_variant_get(value, f"$.{path}", data_type)


def _turn(role: Column, text: Column) -> Column:
    return struct(text_or_empty(role).alias("role"), text_or_empty(text).alias("text"))


def _lookup(mapping: Mapping[str, str], key: Column) -> Column:
    entries = create_map(*map(lit, chain.from_iterable(mapping.items())))
    return try_element_at(entries.cast("map<string, string>"), key)
