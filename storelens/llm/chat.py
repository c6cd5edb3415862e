"""Chat formatting: conversations as training text whose turns can always be read back exactly.

Each turn is rendered with the marks of its role and then reparsed. Where the parser recovers anything but the source, for
instance because a text holds a mark itself, the text is escaped further until both are identical. Only assistant texts
bear a loss; their places are kept beside the text.

Turns are ordered by turn number, nulls first, then by role and text; repeated rows are turns of their own. A null role or
text counts as empty, and rows without a conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = "conv_id long, part int, text string, loss array<int>"


@dataclass(frozen=True)
class Template:
    """Marks before and after the texts of each role. One role may open without a mark.

    The texts of roles without marks of their own stand after ``named[0]``, the role and ``named[1]``, up to ``named[2]``.
    ``reserved`` lists further control strings that no text may hold. Marks have two characters or more, no backslash, and none starts with another.

    >>> Template().turn("user", "Hello")
    ('[INST]Hello[/INST]', 6, 11)
    """

    roles: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("", "</s>")})
    named: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "</s>")
    reserved: tuple[str, ...] = ("<s>",)

    @cached_property
    def marks(self) -> list[str]:
        """All control strings, the longest first."""
        found = {*self.named, *self.reserved, *(m for pair in self.roles.values() for m in pair if m)}
        if any(len(m) < 2 or "\\" in m or any(m != n and m.startswith(n) for n in found) for m in found):
            raise ValueError("marks need two characters or more, no backslash, and none may start with another")
        return sorted(found, key=lambda m: (-len(m), m))

    @cached_property
    def _patterns(self) -> tuple[re.Pattern, re.Pattern, re.Pattern, re.Pattern]:
        """A mark; where to escape: at marks only, or at every character that starts one; an escape to undo."""
        first = "[" + "".join(sorted({re.escape(m[0]) for m in self.marks})) + "]"
        mark = "|".join(map(re.escape, self.marks))
        return (re.compile(mark), re.compile(rf"(?={mark}|{first}\\)({first})"), re.compile(f"({first})"),
                re.compile(rf"({first})\\"))

    def _escapes(self, text: str) -> Iterator[str]:
        """``text`` as it is, and with a backslash after ever more of the characters that start a mark."""
        _, at_marks, everywhere, _ = self._patterns
        yield text
        yield at_marks.sub(r"\1\\", text)
        yield everywhere.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return self._patterns[3].sub(r"\1", text)

    def _until(self, mark: str, text: str, at: int) -> tuple[str, int]:
        """The unescaped text from ``at`` to the next mark, which must be this one, and the end of the mark."""
        found = self._patterns[0].search(text, at)
        if not found or found[0] != mark:
            raise ValueError(f"{mark!r} expected after position {at}")
        return self.unescape(text[at:found.start()]), found.end()

    def parse(self, text: str, at: int = 0) -> Iterator[tuple[str, str, int]]:
        """Role, text and end of each turn from ``at`` on."""
        while at < len(text):
            start = self._patterns[0].match(text, at)
            role = next((r for r, (before, _) in self.roles.items() if before == (start[0] if start else "")), None)
            if role is None and start and start[0] == self.named[0]:
                role, at = self._until(self.named[1], text, start.end())
                close = self.named[2]
            else:
                # A turn may be empty: then the role that opens without a mark starts with its closing one.
                if role is None and start:
                    role = next((r for r, (before, after) in self.roles.items() if not before and start[0] == after), None)
                if role is None:
                    raise ValueError(f"no turn starts at position {at}")
                at, close = at + len(self.roles[role][0]), self.roles[role][1]
            said, at = self._until(close, text, at)
            yield role, said, at

    def turn(self, role: str, text: str) -> tuple[str, int, int]:
        """The rendered turn, and from where to where its text stands in it."""
        for name in self._escapes(role) if role not in self.roles else [role]:
            before, after = self.roles.get(role) or (self.named[0] + name + self.named[1], self.named[2])
            for said in self._escapes(text):
                rendered = before + said + after
                try:
                    if list(self.parse(rendered)) == [(role, text, len(rendered))]:
                        return rendered, len(before), len(before) + len(said)
                except ValueError:
                    continue
        raise ValueError(f"the template can't express a turn of {role!r}")


def _render(template: Template):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [template.turn(role, text) for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist())]
            rendered, starts, ends = zip(*turns) if turns else ((), (), ())
            yield pa.RecordBatch.from_pydict({
                "conv_id": batch["conv_id"], "turn": batch["turn"], "role": batch["role"],
                "rendered": pa.array(rendered, pa.string()), "start": pa.array(starts, pa.int32()),
                "end": pa.array(ends, pa.int32())})
    return run


def _batches(rows: Iterator[tuple], schema: pa.Schema, text: int | None = None) -> Iterator[pa.RecordBatch]:
    """Rows as batches of up to 1,000, or fewer once their column ``text`` holds a few million characters."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 0 if text is None else len(row[text])
        if len(held) == 1000 or size > 1 << 22:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _join(learned: str, max_chars: int):
    """Turns in order as parts of whole conversations."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conversation, part, texts, loss, size = None, -1, [], [], 0
        for batch in batches:
            for conv_id, role, text, start, end in zip(
                    *(batch[c].to_pylist() for c in ("conv_id", "role", "rendered", "start", "end"))):
                same = part >= 0 and conv_id == conversation
                if not same or size + len(text) > max_chars:
                    if part >= 0:
                        yield conversation, part, "".join(texts), loss
                    conversation, part, texts, loss, size = conv_id, part + 1 if same else 0, [], [], 0
                if role == learned:
                    loss += [size + start, size + end]
                texts.append(text)
                size += len(text)
        if part >= 0:
            yield conversation, part, "".join(texts), loss

    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()),
                        ("loss", pa.list_(pa.int32()))])
    return lambda batches: _batches(parts(batches), schema, text=2)


def format_conversations(turns: DataFrame, template: Template = Template(), learned: str = "assistant",
                         max_chars: int = 1 << 20) -> DataFrame:
    """One text for each conversation, with the [from, to) places of the ``learned`` role's texts as a flat list.

    ``turns`` has conv_id, turn, role and text. A conversation of over ``max_chars`` characters comes in several parts, cut
    between turns, so that no task holds it whole. The parts of a conversation follow each other within a partition.
    """
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                         *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rendered = turns.mapInArrow(_render(template),
                                "conv_id long, turn long, role string, rendered string, start int, end int")
    return (rendered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "rendered")
            .mapInArrow(_join(learned, max_chars), PARTS))


def _digest(template: Template):
    """Reads the parts of conversations in order."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conversation, n_turns, loss_chars, size, said, learned = None, 0, 0, 0, None, None
        for batch in batches:
            for conv_id, part, text, loss in zip(*(batch[c].to_pylist() for c in ("conv_id", "part", "text", "loss"))):
                if not part:
                    if said:
                        yield conversation, n_turns, said.hexdigest(), loss_chars, learned.hexdigest(), size
                    conversation, n_turns, loss_chars, size = conv_id, 0, 0, 0
                    said, learned = hashlib.sha256(), hashlib.sha256()
                for role, words, _ in template.parse(text):
                    n_turns += 1
                    said.update(f"{role}\n{words}\n".encode())
                for start, end in zip(loss[::2], loss[1::2]):
                    words = template.unescape(text[start:end])
                    loss_chars += len(words)
                    learned.update(words.encode())
                size += len(text)
        if said:
            yield conversation, n_turns, said.hexdigest(), loss_chars, learned.hexdigest(), size

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return lambda batches: _batches(digests(batches), schema)


def conversation_digests(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """What can be read back from formatted conversations: turns, the text that bears a loss, and sizes, as checksums.

    ``formatted`` comes straight from ``format_conversations``, whose order it needs.
    """
    return formatted.mapInArrow(_digest(template), "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                                   "loss_sha256 string, formatted_chars long")
