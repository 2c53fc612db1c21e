"""Formatting conversations as training examples, one per assistant turn."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|turn|>", "<|end|>"
# Strings that a trainer or tokenizer may read as control tokens; texts never hold them unescaped.
CONTROL_STRINGS = (TURN_START, TURN_END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
# Characters of formatted text that a task gathers before it hands them on.
BATCH_CHARACTERS = 4_000_000

_PLAIN = re.compile("|".join(re.escape(c[0]) + r"(?=\\*" + re.escape(c[1:]) + ")" for c in CONTROL_STRINGS))
_ESCAPED = re.compile("|".join("(?<=" + re.escape(c[0]) + r")\\(?=\\*" + re.escape(c[1:]) + ")" for c in CONTROL_STRINGS))
_TURN = re.compile(re.escape(TURN_START) + r"(.*?)\n(.*?)" + re.escape(TURN_END), re.DOTALL)


def escape(text: str) -> str:
    r"""Put a backslash after the first character of every control string, also of those that have some already."""
    return _PLAIN.sub(lambda match: match[0] + "\\", text)


def unescape(text: str) -> str:
    """Take away the backslash that ``escape`` has put in."""
    return _ESCAPED.sub("", text)


def _role_line(role: str) -> str:
    """A role on one line: line breaks are written as an escape of their own."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], unescape(line))


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted example."""
    return [(_role_of(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _examples(turns: list[dict], reply_role: str) -> Iterator[tuple[int, str, int, int]]:
    """(turns, formatted text, target start, target end) for every reply, and once for turns after the last."""
    prefix = ""
    ended = True
    for number, turn in enumerate(turns, 1):
        head = f"{TURN_START}{_role_line(turn['role'] or '')}\n"
        text = escape(turn["text"] or "")
        start = len(prefix) + len(head)
        prefix += head + text + TURN_END
        ended = turn["role"] == reply_role
        if ended:
            yield number, prefix, start, start + len(text)
    if not ended:
        yield len(turns), prefix, len(prefix), len(prefix)


def expand_replies(conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                   role_column: str = "role", text_column: str = "text", reply_role: str = "assistant") -> DataFrame:
    """One example (conv_id, n_turns, formatted, target_start, target_end) per assistant turn.

    ``formatted`` holds all turns up to and including the reply. Only the
    characters from ``target_start`` up to ``target_end`` are trainable: the
    text of that reply. Turns after the last reply, and conversations without
    one, give a last example with an empty target, so that no turn is lost.
    Control strings inside texts and roles are escaped; ``parse_turns`` reads
    everything back.

    Turns are ordered by number, null first, then by role and text; repeated
    rows are repeated turns. Null roles and texts count as empty, and rows
    without an id form one conversation. A task holds one conversation and a
    bounded share of its examples at a time.
    """
    turns = conversations.select(
        F.col(id_column).alias("conv_id"),
        F.struct(F.col(turn_column).alias("turn"), F.col(role_column).alias("role"),
                 F.col(text_column).alias("text")).alias("entry"))
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("turns"))
    id_type = gathered.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "formatted", "target_start", "target_end"]

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.int64()]
            rows: list[tuple] = []
            size = 0
            for conv_id, listed in zip(batch.column("conv_id"), batch.column("turns")):
                for example in _examples(listed.as_py(), reply_role):
                    rows.append((conv_id.as_py(), *example))
                    size += len(example[1])
                    if size > BATCH_CHARACTERS:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds)), names)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds)), names)

    return gathered.mapInArrow(
        expand, f"conv_id {id_type}, n_turns long, formatted string, target_start long, target_end long")
