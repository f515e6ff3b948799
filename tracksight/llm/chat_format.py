"""Conversations of any record layout, written in one chat template with a mask for the loss.

Sources name things differently: a list of messages with role and content, pairs of
prompt and completion, instructions with an input.  Each JSON record is given a
fingerprint, a hash of the paths of its fields, and the fingerprint selects a mapping that
says which paths hold which turns.  A mapping is a line of data (``Layout``), so a new
source needs no code.  A record that no mapping knows has null turns, and keeps its
fingerprint, by which such records can be counted and a mapping be added.

The template marks where turns begin and end.  Text that itself looks like a mark, of this
or another template, is escaped by backslashes behind its first character; ``read_back``
takes them out, so that every text comes back as it was.  The loss covers exactly the texts of
the assistant, without marks.

A null text is an empty one, a null role an empty name.  A record that is null or no JSON
object has no fields and no turns.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tracksight.llm.columns import per_row

ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
BEGIN, END, ROLE_END = "<|im_start|>", "<|im_end|>", "\n"
# Marks of common chat templates and vocabularies.
CONTROL = (BEGIN, END, "<|endoftext|>", "<|system|>", "<|user|>", "<|assistant|>", "<|eot_id|>", "<|start_header_id|>",
           "<|end_header_id|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
FORMATTED = "struct<text string, loss array<struct<start long, end long>>>"
TURNS = "array<struct<role string, text string>>"


class Layout(NamedTuple):
    """Where a record's turns are: ``(role, path)`` pairs in order, or a list of messages with paths of role and text.

    Paths of texts joined by ``+`` make one turn.  Fields in ``optional`` may be missing from a record.
    """

    turns: tuple[tuple[str, str], ...] = ()
    messages: str = ""
    role: str = ""
    text: str = ""
    optional: tuple[str, ...] = ()

    def paths(self) -> set[str]:
        if self.messages:
            return {f"{self.messages}[].{self.role}", f"{self.messages}[].{self.text}", *self.optional}
        return {path for _, joined in self.turns for path in joined.split("+")} | set(self.optional)


LAYOUTS = (
    Layout(messages="messages", role="role", text="content", optional=("id",)),
    Layout(messages="conversations", role="from", text="value", optional=("id",)),
    Layout((("system", "system"), ("user", "prompt"), ("assistant", "completion")), optional=("id", "system")),
    Layout((("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("id", "system")),
    Layout((("user", "instruction+input"), ("assistant", "output")), optional=("id", "input")),
)


def field_paths(value, path: str = "") -> Iterator[str]:
    """Dotted paths of all plain values of a record; ``[]`` stands for any element of a list."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from field_paths(inner, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for inner in value:
            yield from field_paths(inner, path + "[]")
    else:
        yield path


def fingerprint(paths: set[str]) -> int:
    """A signed 64-bit hash of the set of paths."""
    return int.from_bytes(xxhash.xxh64_digest("\n".join(sorted(paths)).encode()), "big", signed=True)


def layouts_by_fingerprint(layouts: tuple[Layout, ...]) -> dict[int, Layout]:
    """Every set of paths that a layout allows, with and without its optional fields."""
    known = {}
    for layout in layouts:
        for n in range(len(layout.optional) + 1):
            for missing in combinations(layout.optional, n):
                known[fingerprint(layout.paths() - set(missing))] = layout
    return known


def _turns(record: dict, layout: Layout) -> list[tuple[str, str]]:
    def text(value) -> str:
        return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)

    if layout.messages:
        messages = ((text(m.get(layout.role)), text(m.get(layout.text))) for m in record[layout.messages])
        return [(ROLES.get(role, role), said) for role, said in messages]
    parts = ((role, [text(record[path]) for path in joined.split("+") if path in record]) for role, joined in layout.turns)
    return [(role, "\n".join(found)) for role, found in parts if found]


def canonical_turns(record: str | Column = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """``fingerprint, turns`` of JSON records; ``turns`` is null where no layout has the record's fields."""
    known = layouts_by_fingerprint(layouts)

    def convert(text: str | None):
        try:
            value = json.loads(text or "null")
        except ValueError:
            value = None
        value = value if isinstance(value, dict) else {}
        key = fingerprint(set(field_paths(value)))
        turns = None if key not in known else [{"role": role, "text": said} for role, said in _turns(value, known[key])]
        return key, turns

    return per_row(convert, f"struct<fingerprint long, turns {TURNS}>", F.col(record) if isinstance(record, str) else record)


def _pattern(control: tuple[str, ...], escapes: str) -> re.Pattern:
    """Control strings with ``escapes`` backslashes behind the first character.

    The first character is in no other place of any control string but at its beginning, so matches never overlap.
    """
    return re.compile("|".join(f"(?<={re.escape(c[0])}){escapes}(?={re.escape(c[1:])})" for c in control))


ESCAPABLE, ESCAPED = _pattern(CONTROL, r"\\*"), _pattern(CONTROL, r"\\+")


def escape(text: str) -> str:
    """One more backslash within everything that is a mark, or an escaped one."""
    return ESCAPABLE.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: m[0][1:], text)


def _header(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role(header: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(header))


def formatted(turns: str | Column = "turns") -> Column:
    """``text, loss``: turns in the template, and the spans of the assistant's texts in code points, end exclusive.

    Null turns give a null.
    """
    def write(said: list[dict] | None):
        if said is None:
            return None, None
        parts, at, loss = [], 0, []
        for turn in said:
            head, text = f"{BEGIN}{_header(turn['role'] or '')}{ROLE_END}", escape(turn["text"] or "")
            start = at + len(head)
            if turn["role"] == "assistant":
                loss.append({"start": start, "end": start + len(text)})
            parts += [head, text, END + "\n"]
            at = start + len(text) + len(END) + 1
        return "".join(parts), loss

    return per_row(write, FORMATTED, F.col(turns) if isinstance(turns, str) else turns)


def read_back(chat: str | Column = "chat") -> Column:
    """``turns, learned``: the turns of a formatted conversation, and the texts that its loss covers."""
    turn = re.compile(f"{re.escape(BEGIN)}(.*?){ROLE_END}(.*?){re.escape(END)}\n", re.DOTALL)

    def read(value: dict | None):
        if value is None or value["text"] is None:
            return None, None
        turns = [{"role": _role(role), "text": unescape(text)} for role, text in turn.findall(value["text"])]
        return turns, [unescape(value["text"][s["start"]:s["end"]]) for s in value["loss"]]

    return per_row(read, f"struct<turns {TURNS}, learned array<string>>", F.col(chat) if isinstance(chat, str) else chat)
