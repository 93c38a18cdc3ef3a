"""Formatting conversations for training, with the place of every turn.

A template is a black box that renders a list of turns as one string.  To
learn which part of it each turn makes, successive prefixes of the
conversation are rendered and consecutive outputs compared: what the longer
one adds is the turn's span.  If the longer output does not begin with the
shorter one, the template rewrites history and its turns can't be told
apart; the turn is then flagged.  Within the span, rendering the turn once
more with a probe in place of its text shows where the text lies.

The default template writes every turn by itself, so long conversations are
rendered in stretches of ``STRETCH`` turns, each after the ``CONTEXT`` turns
before it, and the work grows with their length and not with its square.  Any
other template may look at all turns and gets true prefixes.  Turns are sorted by Spark and read as a stream.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.rows import slices

STRETCH = 32
CONTEXT = 8
PROBE = "\ue000\ue001"

# Strings that mark turns here or in common chat templates.
CONTROL = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<s>", "</s>")
MARKED = re.compile("|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in CONTROL))
ESCAPED = re.compile("|".join(re.escape(c[0]) + r"\\+" + re.escape(c[1:]) for c in CONTROL))

Turn = tuple[str, str]


def escape(text: str) -> str:
    """``text`` without control strings: each gets a backslash after its first
    character, as does one that has backslashes there already."""
    return MARKED.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: role and text between control strings."""
    return "".join(
        f"<|im_start|>{escape(role).replace('%', '%25').replace(chr(10), '%0A')}\n{escape(text)}<|im_end|>\n" for role, text in turns)


def role_of(span: str) -> str:
    """The role in a span of ``marked_turns``."""
    head = span[len("<|im_start|>"):span.index("\n")]
    return unescape(head.replace("%0A", "\n").replace("%25", "%"))


FORMATTED = (
    "conv_id bigint, position bigint, span string, text_start bigint, text_end bigint, in_loss boolean, rewrites boolean"
)


def spans(turns: Iterator[tuple[int, str, str]], template: Callable[[list[Turn]], str]) -> Iterator[tuple]:
    """Rows of ``FORMATTED`` for turns sorted by conversation."""
    current, position, recent, shorter = None, 0, [], ""
    for conv_id, role, text in turns:
        if conv_id != current or position == 0:
            current, position, recent, shorter = conv_id, 0, [], template([])
        elif template is marked_turns and len(recent) >= STRETCH + CONTEXT:
            recent = recent[-CONTEXT:]
            shorter = template(recent)
        longer = template([*recent, (role, text)])
        rewrites = not longer.startswith(shorter)
        span = "" if rewrites else longer[len(shorter):]
        probed = template([*recent, (role, PROBE)])[len(shorter):]
        start = probed.find(PROBE)
        end = len(span) - (len(probed) - start - len(PROBE))
        if rewrites or start < 0:
            start = end = 0
        yield conv_id, position, span, start, end, role == "assistant" and end > start, rewrites
        recent.append((role, text))
        shorter, position = longer, position + 1


def format_conversations(turns: DataFrame, template: Callable[[list[Turn]], str] = marked_turns) -> DataFrame:
    """One row per row of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``span`` is the part of the formatted conversation that the turn makes,
    and the spans of a conversation in order of ``position`` are its whole
    format.  ``text_start`` and ``text_end`` place the turn's text, as the
    template writes it, in the span; ``in_loss`` says whether it is trained
    on (assistants' texts).  ``rewrites`` flags turns at which the template
    changed what it had written before; they have no span.

    Turns come by ``turn``, ties and repeated rows by role and text; a null
    turn comes first, and a null role or text counts as empty.  Other columns
    are ignored; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = (row for batch in slices(batches) for row in zip(*[column.to_pylist() for column in batch.columns[:3]]))
        names = [c.split()[0] for c in FORMATTED.split(", ")]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_()]
        done = []
        for row in spans(read, template):
            done.append(row)
            if len(done) == 2_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
                done = []
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

    texts = turns.select(
        F.col("conv_id").cast("bigint"), "turn",
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    ordered = texts.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, FORMATTED)


DIGESTS = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)


def digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, what reading its format back gives: the number of
    turns, a digest of roles and texts, and size and digest of the texts
    trained on.  Takes the output of ``format_conversations`` with the
    default template, as it comes."""
    import hashlib

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        current = None
        for batch in batches:
            for conv_id, position, span, start, end, in_loss in zip(*[column.to_pylist() for column in batch.columns[:6]]):
                if position == 0:
                    if current:
                        done.append(current)
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = unescape(span[start:end])
                current[1] += 1
                current[2].update(f"{role_of(span)}\n{text}\n".encode("utf-8", "replace"))
                if in_loss:
                    current[3] += len(text)
                    current[4].update(text.encode("utf-8", "replace"))
                current[5] += len(span)
            yield rows(done)
            done = []
        yield rows([current] if current else [])

    def rows(done: list) -> pa.RecordBatch:
        columns = list(zip(*[(a, b, c.hexdigest(), d, e.hexdigest(), f) for a, b, c, d, e, f in done])) or [()] * 6
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in DIGESTS.split(", ")])

    return formatted.mapInArrow(run, DIGESTS)
