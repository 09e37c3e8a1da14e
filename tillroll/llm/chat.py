"""Chat records of many layouts as canonical turns, and turns as training text with a loss mask.

The layout of each record is recognised by the hash of its nested field paths, fields that no layout needs left
out. The hash selects a declarative mapping that says where the turns, their roles and their texts are. Formatting marks
each turn with control strings and escapes such strings inside texts, so that a whole conversation is one text
that splits back into its turns exactly.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
# Strings with a meaning of their own in common chat templates.
CONTROL_STRINGS = (TURN_START, TURN_END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TRAINED_ROLE = "assistant"
# Conversations are written in parts of about this many characters, cut between turns.
PART_CHARS = 1 << 20
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

_CONTROL = "|".join(map(re.escape, CONTROL_STRINGS))
_ESCAPED = re.compile(rf"\\(\\*(?:{_CONTROL}))")
# Parts of a variant's schema, such as OBJECT<messages: ARRAY<OBJECT<`first name`: STRING>>>.
_SCHEMA_PART = re.compile(r"(`(?:[^`]|``)*`|\w+): |(OBJECT<|ARRAY<|>|\w+(?:\([\d,]+\))?)")
_TURN = re.compile(
    rf"(?<!\\){re.escape(TURN_START)}(.*?)\n(.*?)\n{re.escape(TURN_END)}\n", re.DOTALL
)


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns: a list of messages, or fixed fields with a role each."""

    name: str
    messages: str | None = None
    role: str = "role"
    text: str = "content"
    fields: dict[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        """The nested field paths of a record of this layout."""
        if self.fields:
            return sorted(self.fields)
        prefix = f"{self.messages}[]." if self.messages else ""
        return sorted([f"{prefix}{self.role}", f"{prefix}{self.text}"])

    def turns(self, record: Column) -> Column:
        """The record's turns as array<struct<role, text>>."""
        turn = lambda role, text: F.struct(role.alias("role"), F.coalesce(text, F.lit("")).alias("text"))
        at = lambda path, kind="string": F.try_variant_get(record, f"$.{path}", kind)
        if self.fields:
            return F.array(*(turn(F.lit(role), at(path)) for path, role in self.fields.items()))
        if self.messages is None:
            return F.array(turn(at(self.role), at(self.text)))
        messages = at(self.messages, f"array<struct<`{self.role}`: string, {self.text}: string>>")
        return F.transform(messages, lambda m: turn(_canonical_role(m[self.role]), m[self.text]))


def _canonical_role(role: Column) -> Column:
    known = F.create_map(*(F.lit(name) for pair in ROLE_NAMES.items() for name in pair))
    return F.coalesce(known[role], role)


LAYOUTS = (
    Layout("turn", text="text"),
    Layout("turn with content"),
    Layout("messages", messages="messages"),
    Layout("conversations", messages="conversations", role="from", text="value"),
    Layout("prompt and completion", fields={"prompt": "user", "completion": "assistant"}),
    Layout("prompt and response", fields={"prompt": "user", "response": "assistant"}),
    Layout("system, prompt and response", fields={"system": "system", "prompt": "user", "response": "assistant"}),
    Layout("question and answer", fields={"question": "user", "answer": "assistant"}),
    Layout("instruction", fields={"instruction": "user", "output": "assistant"}),
    Layout("instruction with input", fields={"instruction": "system", "input": "user", "output": "assistant"}),
)


def fingerprint(paths: list[str]) -> str:
    """Hash of a layout's field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def field_paths(schema: str) -> list[str]:
    """Paths of the values in a variant's schema, such as `messages[].role`."""
    paths, parents, path = [], [], ""
    for name, part in _SCHEMA_PART.findall(schema):
        if name:
            path = parents[-1] + (name[1:-1].replace("``", "`") if name[0] == "`" else name)
        elif part == "OBJECT<":
            parents.append(f"{path}." if path else "")
        elif part == "ARRAY<":
            path += "[]"
            parents.append("")
        elif part == ">":
            parents.pop()
        else:
            paths.append(path)
    return paths


def recognise(schema: str, layouts: tuple[Layout, ...] = LAYOUTS) -> str | None:
    """Name of the layout whose fingerprint the record's paths have, or have once other fields are left out.

    If that fits several layouts, lists of messages go first, then layouts with more fields.
    """
    paths = field_paths(schema)
    by_need = sorted(layouts, key=lambda layout: (layout.messages is None, -len(layout.paths())))
    exact = [layout for layout in layouts if fingerprint(layout.paths()) == fingerprint(paths)]
    within = (at for at in by_need if fingerprint(at.paths()) == fingerprint([p for p in paths if p in at.paths()]))
    found = exact[0] if exact else next(within, None)
    return found and found.name


def layout_name(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Name of a variant record's layout; null if it has none of them."""

    @F.arrow_udf("string")
    def names(schemas: pa.Array) -> pa.Array:
        known = lru_cache(maxsize=10_000)(lambda schema: recognise(schema, layouts))
        return pa.array([known(schema or "") for schema in schemas.to_pylist()], pa.string())

    return names(F.schema_of_variant(record))


def canonical_turns(records: DataFrame, record_col: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row per turn: the records' other columns, then `layout`, `place` in the record, `role` and `text`.

    `record_col` is a variant. Fields that a layout doesn't need are ignored. A null text becomes empty. A null
    record, one of an unknown layout or one without turns keeps one row with null role and text. Other columns named
    like the new ones are replaced.
    """
    turns = F.lit(None)
    for layout in layouts:
        turns = F.when(F.col("layout") == layout.name, layout.turns(F.col(record_col))).otherwise(turns)
    others = [c for c in records.columns if c not in (record_col, "layout", "place", "role", "text")]
    return (
        records.withColumn("layout", layout_name(F.col(record_col), layouts))
        .select(*others, "layout", F.posexplode_outer(turns).alias("place", "_turn"))
        .select(*others, "layout", "place", "_turn.role", "_turn.text")
    )


def escape(text: Column) -> Column:
    """Put a backslash before every control string, in front of any backslashes already there."""
    return F.regexp_replace(text, rf"(\\*(?:{_CONTROL}))", r"\\$1")


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _ESCAPED.sub(r"\1", text)


def format_turns(turns: DataFrame) -> DataFrame:
    """Add `formatted`, the turn as training text, and `loss_start` and `loss_end`, its trained characters.

    Only texts of the assistant are trained on; other turns have null bounds. A null role or text is
    written as empty. Line breaks in a role become spaces.
    """
    head = F.concat(F.lit(TURN_START), escape(F.translate(F.coalesce("role", F.lit("")), "\n", " ")), F.lit("\n"))
    body = escape(F.coalesce("text", F.lit("")))
    trained = F.col("role") == TRAINED_ROLE
    return turns.withColumns({
        "formatted": F.concat(head, body, F.lit(f"\n{TURN_END}\n")),
        "loss_start": F.when(trained, F.length(head)),
        "loss_end": F.when(trained, F.length(head) + F.length(body)),
    })


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a formatted conversation, found by the marks between them."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]


def conversation_texts(formatted: DataFrame, id_col: str, order: list[str], part_chars: int = PART_CHARS) -> DataFrame:
    """Whole conversations as training text: `id_col`, `part`, `text` and `loss`, the trained spans of the text.

    Turns follow one another in `order`. A conversation beyond `part_chars` characters goes on in further parts, so that
    its length doesn't matter; each part holds whole turns. Ids are integers; turns without an id form one conversation.
    """
    schema = pa.schema([
        (id_col, pa.int64()), ("part", pa.int64()), ("text", pa.string()),
        ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ])

    def join(batches):
        key, part, turns, loss, size = None, 0, [], [], 0
        for batch in batches:
            for new_key, text, start, end in zip(*(column.to_pylist() for column in batch.columns)):
                if turns and (new_key != key or size >= part_chars):
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (key, part, "".join(turns), loss)))], schema)
                    part, turns, loss, size = part + 1, [], [], 0
                if new_key != key:
                    key, part = new_key, 0
                if start is not None:
                    loss.append({"start": size + start, "end": size + end})
                turns.append(text)
                size += len(text)
        if turns:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (key, part, "".join(turns), loss)))], schema)

    return (
        formatted.repartition(id_col)
        .sortWithinPartitions(id_col, *order)
        .select(F.col(id_col).cast("long"), "formatted", "loss_start", "loss_end")
        .mapInArrow(join, f"`{id_col}` bigint, part bigint, text string, loss array<struct<start: bigint, end: bigint>>")
    )


def conversation_digests(formatted: DataFrame, id_col: str, order: list[str]) -> DataFrame:
    """Per conversation, read back from its text: counts and digests.

    `turns_sha256` covers role and text of each turn, `loss_sha256` the unescaped text under the loss mask.
    """
    schema = pa.schema([
        (id_col, pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
    ])

    def closed(key, n_turns, turns, loss_chars, loss, chars):
        return dict(zip(schema.names, (key, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)))

    def digest(batches):
        state = None
        for batch in batches:
            rows = []
            for key, part, text, spans in zip(*(column.to_pylist() for column in batch.columns)):
                if part == 0:
                    if state:
                        rows.append(closed(*state))
                    state = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, body in read_turns(text):
                    state[1] += 1
                    state[2].update(f"{role}\n{body}\n".encode())
                for span in spans:
                    trained = unescape(text[span["start"] : span["end"]])
                    state[3] += len(trained)
                    state[4].update(trained.encode())
                state[5] += len(text)
            yield pa.RecordBatch.from_pylist(rows, schema)
        if state:
            yield pa.RecordBatch.from_pylist([closed(*state)], schema)

    # The parts of a conversation leave one task in order, and are read in that order without another shuffle.
    return conversation_texts(formatted, id_col, order).mapInArrow(
        digest,
        f"`{id_col}` bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint",
    )
