r"""Chat template formatting with round-trip validation.

    conversation := turn*
    turn         := turn_start role role_end text turn_end separator

Within a role or text, the escape character followed by itself or by the last character of a marker decodes to that
character, and an unescaped marker is an error. Each turn is first rendered verbatim. Escaping is applied incrementally
and only if the round trip fails, so ordinary text is unchanged. The escape character is inserted inside the marker, as
in ``</turn\>``, so that a tokenizer cannot mistake it for a special token either.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiltyard.llm.arrays import slice_batches
from tiltyard.llm.corpus import valid_utf8_text
from tiltyard.sinks.scratch import materialize

TRAINED_ROLE = "assistant"
BLOCK_TURNS = 1024
PART_CHARS = 1 << 20
_ROWS_PER_BATCH = 64
_PART_SCHEMA = "block long, part int, is_whole boolean, text string, loss_spans array<struct<start: long, end: long>>"
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


class GrammarError(ValueError):
    """Raised when text is not a valid sequence of turns for the template."""


class Turn(NamedTuple):
    role: str
    text: str


class _Field:
    """A role or text field in the grammar, defined by its end marker and the markers that must be escaped in it."""

    def __init__(self, end: str, markers: Iterable[str], escape: str):
        self._end, self._escape = end, escape
        markers = [end, *markers]
        escape_pattern = (
            re.escape(escape)
            + f"([{re.escape(escape + ''.join(sorted({marker[-1] for marker in markers})))}])"
        )
        self._escaped = re.compile(escape_pattern)
        self._tokens = re.compile("|".join([escape_pattern, *map(re.escape, markers)]))
        self._breaks = re.compile(
            "|".join(
                f"(?<={re.escape(marker[:-1])})(?={re.escape(marker[-1])})"
                for marker in markers
            )
        )
        suffixes = (
            marker[offset:] for marker in markers for offset in range(1, len(marker))
        )
        if any(end.startswith(suffix) or suffix.startswith(end) for suffix in suffixes):
            raise ValueError(
                f"the marker {end!r} can overlap another, so text before it could not be told from it"
            )

    def spellings(self, value: str) -> Iterator[str]:
        """Yield the value verbatim, then with markers escaped, then with escape characters also doubled."""
        yield value
        yield self._breaks.sub(lambda _: self._escape, value)
        yield self._breaks.sub(
            lambda _: self._escape, value.replace(self._escape, 2 * self._escape)
        )

    def unescape(self, escaped_value: str) -> str:
        return self._escaped.sub(r"\1", escaped_value)

    def read(self, text: str, position: int) -> tuple[str, int]:
        """Return the unescaped value starting at ``position`` and the position after its end marker."""
        marker = next(
            (
                token
                for token in self._tokens.finditer(text, position)
                if token[1] is None
            ),
            None,
        )
        if marker is None or marker[0] != self._end:
            raise GrammarError(
                f"expected {self._end!r} to be the next marker after position {position}"
            )
        return self.unescape(text[position : marker.start()]), marker.end()


@dataclass
class ChatTemplate:
    """The markers that define a chat format, with methods to render and parse it."""

    turn_start: str = "<turn>"
    role_end: str = "\n"
    turn_end: str = "</turn>"
    separator: str = "\n"
    escape: str = "\\"

    def __post_init__(self):
        markers = (self.turn_start, self.role_end, self.turn_end)
        if len(self.escape) != 1 or not all(markers) or self.escape in "".join(markers):
            raise ValueError(
                "markers must not be empty, and the escape must be one character that none of them holds"
            )
        self._role = _Field(
            self.role_end, (self.turn_start, self.turn_end), self.escape
        )
        self._text = _Field(self.turn_end, (self.turn_start,), self.escape)

    def parse(self, formatted_text: str) -> list[Turn]:
        """Parse formatted text into turns, left to right and without backtracking."""
        turns, position = [], 0
        while position < len(formatted_text):
            role, position = self._role.read(
                formatted_text,
                _consume_marker(self.turn_start, formatted_text, position),
            )
            text, position = self._text.read(formatted_text, position)
            position = _consume_marker(self.separator, formatted_text, position)
            turns.append(Turn(role, text))
        return turns

    def render(self, turn: Turn) -> tuple[str, int, int]:
        """Return the minimally escaped rendering that round-trips, and the start and end offsets of the turn's text."""
        for role, text in zip(
            self._role.spellings(turn.role), self._text.spellings(turn.text)
        ):
            header = self.turn_start + role + self.role_end
            rendered = header + text + self.turn_end + self.separator
            try:
                if self.parse(rendered) == [turn]:
                    return rendered, len(header), len(header) + len(text)
            except GrammarError:
                continue
        raise GrammarError(f"no escaping makes a turn of {turn.role!r} parse back")

    def unescape(self, text: str) -> str:
        """Unescape a turn's text taken from a formatted conversation."""
        return self._text.unescape(text)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate | None = None,
    block_turns: int = BLOCK_TURNS,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render ``conv_id``, ``turn``, ``role`` and ``text`` as training ``text`` with ``loss_spans``.

    Spans are end-exclusive code point offsets covering the assistant's text. A conversation usually produces a single
    row, flagged ``is_whole``. Long conversations are split so they need not fit in one task: a new ``block`` starts
    every ``block_turns`` turn numbers, counting from 0, and each block is split into ``part``s at ``part_chars``
    characters. Turns are never split, and concatenating the rows in block and part order gives the full text.

    Turns are sorted by number (nulls last), then by role and text. A null role or text is treated as empty, invalid
    UTF-8 is replaced with U+FFFD, duplicate rows are kept as duplicate turns, and a null ``conv_id`` forms its own
    conversation. Other columns are ignored. Empty input produces empty output.
    """
    template = template or ChatTemplate()
    df = turns_df.select(
        F.col("conv_id").cast("long"),
        F.floor(F.col("turn") / block_turns).alias("block"),
        "turn",
        F.make_valid_utf8(F.coalesce(F.col("role").cast("string"), F.lit(""))).alias(
            "role"
        ),
        valid_utf8_text(),
    )
    # A sentinel row with a null role tells the task processing block 0 that the conversation has other blocks.
    split_ids_df = df.where("block IS DISTINCT FROM 0").select("conv_id").distinct()
    df = df.unionByName(
        split_ids_df.selectExpr("conv_id", "0L AS block", "'' AS text"),
        allowMissingColumns=True,
    )
    sorted_df = df.repartition("conv_id", "block").sortWithinPartitions(df.columns)

    def render_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, block), block_rows in groupby(rows, itemgetter(0, 1)):
            first_row = next(block_rows)
            is_only_block = block == 0 and first_row[3] is not None
            turns = (
                Turn(*row[3:])
                for row in chain([first_row], block_rows)
                if row[3] is not None
            )
            parts = chain(_render_parts(turns, template, part_chars), [None])
            for part_index, (part, next_part) in enumerate(pairwise(parts)):
                yield conv_id, block, part_index, is_only_block and part_index == 0 and next_part is None, *part

    return _map_partition_rows(
        sorted_df, render_partition, f"conv_id long, {_PART_SCHEMA}"
    )


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Compute counts and digests of each conversation's turns and loss-span text, using only the formatted output.

    Rows flagged ``is_whole`` are parsed without a shuffle; only the rows of split conversations are shuffled. Hashing
    is sequential, so each split conversation is streamed row by row through a single task.
    """
    template = template or ChatTemplate()

    def digest_whole(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, block, part, is_whole, *content in rows:
            if is_whole:
                yield conv_id, block, part, is_whole, None, None, _compute_digest(
                    [content], template
                )
            else:
                yield conv_id, block, part, is_whole, *content, None

    def digest_split(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter(0)):
            yield conv_id, _compute_digest((content for _, *content in parts), template)

    parts_df = formatted_df.select("conv_id", *StructType.fromDDL(_PART_SCHEMA).names)
    first_pass_df = materialize(
        _map_partition_rows(
            parts_df,
            digest_whole,
            f"conv_id long, {_PART_SCHEMA}, digest struct<{_DIGEST_SCHEMA}>",
        )
    )
    split_df = (
        first_pass_df.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("block"), "part")
        .select("conv_id", "text", "loss_spans")
    )
    split_digests_df = _map_partition_rows(
        split_df, digest_split, f"conv_id long, digest struct<{_DIGEST_SCHEMA}>"
    )
    return (
        first_pass_df.where("is_whole")
        .select(split_digests_df.columns)
        .union(split_digests_df)
        .select("conv_id", "digest.*")
    )


def _compute_digest(
    parts: Iterable[list], template: ChatTemplate
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for text, spans in parts:
        turns = template.parse(text)
        loss_text = "".join(
            template.unescape(text[span["start"] : span["end"]]) for span in spans
        )
        turns_hash.update(
            "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _consume_marker(marker: str, text: str, position: int) -> int:
    if not text.startswith(marker, position):
        raise GrammarError(f"expected {marker!r} at position {position}")
    return position + len(marker)


def _render_parts(
    turns: Iterable[Turn], template: ChatTemplate, part_chars: int
) -> Iterator[tuple[str, list]]:
    buffer, spans, n_chars = [], [], 0
    for turn in turns:
        rendered, start, end = template.render(turn)
        if buffer and n_chars + len(rendered) > part_chars:
            yield "".join(buffer), spans
            buffer, spans, n_chars = [], [], 0
        if turn.role == TRAINED_ROLE:
            spans.append((n_chars + start, n_chars + end))
        buffer.append(rendered)
        n_chars += len(rendered)
    if buffer:
        yield "".join(buffer), spans


def _map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply a generator function to the rows of each partition, preserving their order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in slice_batches(batches)
            for row in zip(*batch.to_pydict().values())
        )
        for output_rows in batched(func(input_rows), _ROWS_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*output_rows))), arrow_schema)

    return df.mapInArrow(map_batches, schema)
