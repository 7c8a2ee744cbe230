r"""Tokenize conversations into training sequences with loss masks.

A turn is formatted as ``<turn>role<text>content</turn>``. Role and content are encoded separately
and the markers are inserted as special token ids, so content cannot produce a marker and no token
crosses a loss mask boundary. Control strings in content are still escaped
(``</turn>`` becomes ``<\/turn>``, and ``\`` becomes ``\\``), which keeps the decoded text
unambiguous for tools that work on strings.
"""

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain, groupby
from operator import add, itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, floor, lit, lower
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.corpus import text_or_empty

_POSITION_SCHEMA = "conv_id bigint, part bigint, piece int, is_whole boolean"
_SEQUENCE_SCHEMA = "token_ids array<int>, loss_mask array<boolean>"
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens", "loss_tokens")
_AUDIT_SCHEMA = "said binary, learned binary, " + ", ".join(
    f"{name} bigint" for name in _COUNT_COLUMNS
)
_DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
_BYTE_BPE_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_COMMON_CONTROL_TOKENS = ("<|endoftext|>", "### System:", "### User:", "### Assistant:")
_MAX_VOCABULARY_BYTES = 64 << 20
# BPE merging is quadratic in word length, so long texts are encoded in chunks that end
# before a space where possible.
_TEXT_CHUNK = re.compile(r".{1,8192}(?= |\Z)|.{8192}", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class ChatFormat:
    """A chat template and the byte-level BPE vocabulary that it extends.

    Attributes:
        vocabulary: path to a tiktoken rank file; defaults to ``byte_bpe_50k.tiktoken`` in the
            directory set by the ``TOKENIZER_DIR`` environment variable.
        split_pattern: the vocabulary's pre-tokenization regex.
        markers: the turn-start, content-start and turn-end tokens, assigned the next free ids.
        other_controls: control strings used by other templates, which are also escaped.
        learned_roles: roles whose content contributes to the loss.
        learn_end: whether the turn-end marker of those roles also contributes to the loss.
    """

    vocabulary: str | None = None
    split_pattern: str = _BYTE_BPE_SPLIT
    markers: tuple[str, str, str] = ("<turn>", "<text>", "</turn>")
    other_controls: tuple[str, ...] = _COMMON_CONTROL_TOKENS
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_end: bool = False

    def ranks(self) -> dict[bytes, int]:
        """Load the vocabulary as a token-to-id mapping."""
        path = Path(
            self.vocabulary or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY)
        )
        if path.stat().st_size > _MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large to be sent to every executor")
        entries = map(bytes.split, path.read_bytes().splitlines())
        return {base64.b64decode(token): int(rank) for token, rank in entries}


class ChatCodec:
    """Encodes turns as token ids and decodes them back."""

    def __init__(self, chat_format: ChatFormat, ranks: dict[bytes, int]):
        controls = (*chat_format.markers, *chat_format.other_controls)
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "A control string needs two or more characters, and no backslash"
            )
        self.format = chat_format
        special_ids = range(max(ranks.values()) + 1, max(ranks.values()) + 4)
        self.open_id, self.text_id, self.close_id = special_ids
        self.encoding = tiktoken.Encoding(
            "chat",
            pat_str=chat_format.split_pattern,
            mergeable_ranks=ranks,
            special_tokens=dict(zip(chat_format.markers, special_ids)),
        )
        control_patterns = (
            f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in controls
        )
        self._needs_backslash = re.compile("|".join([r"\\", *control_patterns]))
        self._encoded_role = lru_cache(maxsize=16)(self._encoded)

    def escaped(self, content: str) -> str:
        """Escape content by doubling backslashes and inserting one into each control string."""
        return self._needs_backslash.sub(r"\g<0>\\", content)

    def assembled(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode (role, text) pairs and return their token ids and loss mask."""
        segments, segment_mask = [], []
        for role, text in turns:
            is_target = role in self.format.learned_roles
            header = [self.open_id, *self._encoded_role(role), self.text_id]
            segments += [header, self._encoded(text), [self.close_id]]
            segment_mask += [False, is_target, is_target and self.format.learn_end]
        offsets = np.cumsum([0, *map(len, segments)])
        deltas = np.zeros(offsets[-1] + 1, np.int32)
        np.add.at(deltas, offsets[:-1][segment_mask], 1)
        np.add.at(deltas, offsets[1:][segment_mask], -1)
        return (
            np.fromiter(chain.from_iterable(segments), np.int32),
            np.cumsum(deltas)[:-1] > 0,
        )

    def turns(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """Decode token ids back into (role, text) pairs."""
        positions = (
            np.flatnonzero(ids == marker)
            for marker in (self.open_id, self.text_id, self.close_id)
        )
        return [
            (
                self.content(ids[start + 1 : separator]),
                self.content(ids[separator + 1 : end]),
            )
            for start, separator, end in zip(*positions, strict=True)
        ]

    def content(self, ids: np.ndarray) -> str:
        """Decode token ids and unescape the resulting text."""
        return _ESCAPED.sub(r"\1", self.encoding.decode(ids.tolist()))

    def _encoded(self, content: str) -> list[int]:
        chunks = _TEXT_CHUNK.findall(self.escaped(content))
        return list(chain.from_iterable(map(self.encoding.encode_ordinary, chunks)))


def format_chats(
    turns: DataFrame, chat_format: ChatFormat = ChatFormat(), turns_per_row: int = 64
) -> DataFrame:
    """Build training sequences from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``piece``, ``is_whole``, ``token_ids`` and ``loss_mask``. Most
    conversations produce one row, and ``is_whole`` guarantees it is the only one. Long ones span
    multiple rows ordered by ``part`` (nulls last) and ``piece``. These are built across tasks,
    so conversation length is not a limit.

    A null role or text is treated as empty, and a null ``conv_id`` is a regular grouping key. Rows
    without a turn number sort last. Ties are broken by role and text, and duplicate rows are kept.
    Other columns are ignored.
    """
    ranks = _broadcast_ranks(turns.sparkSession, chat_format)

    def encode_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        codec = ChatCodec(chat_format, ranks.value)
        for (conv_id, part), group in groupby(rows, itemgetter("conv_id", "part")):
            first = next(group)
            is_sentinel = first["role"] is None
            messages = map(
                itemgetter("role", "text"),
                group if is_sentinel else chain([first], group),
            )
            for piece, chunk in enumerate(batched(messages, turns_per_row)):
                is_whole = (
                    part == piece == 0
                    and not is_sentinel
                    and len(chunk) < turns_per_row
                )
                yield conv_id, part, piece, is_whole, *codec.assembled(chunk)

    bucketed_turns = turns.select(
        "conv_id",
        floor(col("turn") / turns_per_row).alias("part"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    # A sentinel row with a null role sorts first in part 0 and signals that other parts exist.
    sentinels = (
        bucketed_turns.where(~col("part").eqNullSafe(0))
        .select("conv_id", lit(0).alias("part"), lit(0).alias("turn"))
        .distinct()
    )
    sorted_turns = (
        bucketed_turns.unionByName(sentinels, allowMissingColumns=True)
        .repartition("conv_id", "part")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return _map_partition_rows(
        sorted_turns, encode_partition, f"{_POSITION_SCHEMA}, {_SEQUENCE_SCHEMA}"
    )


def audit_chats(
    sequences: DataFrame, chat_format: ChatFormat = ChatFormat()
) -> DataFrame:
    """Decode the output of ``format_chats`` to verify what a model would be trained on.

    Returns per ``conv_id``: ``n_turns``; ``turns_sha256`` over each turn's role and text, both
    followed by a line feed; ``loss_chars`` and ``loss_sha256`` of the unescaped text selected by
    the loss mask; ``formatted_chars``; ``n_tokens`` and ``loss_tokens``.

    Rows are decoded map-side, where ``is_whole`` conversations are also hashed. Text is shuffled
    only for the remaining conversations: a hash must be updated in order, so each of them streams
    through a single task, one row at a time.
    """
    ranks = _broadcast_ranks(sequences.sparkSession, chat_format)
    get_position = itemgetter("conv_id", "part", "piece", "is_whole")

    def audit_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        codec = ChatCodec(chat_format, ranks.value)
        for row in rows:
            yield *get_position(row), *_reading(codec, row)

    sorted_audits = (
        _map_partition_rows(
            sequences, audit_partition, f"{_POSITION_SCHEMA}, {_AUDIT_SCHEMA}"
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", asc_nulls_last("part"), "piece")
    )
    return _map_partition_rows(
        sorted_audits, _merge_audit_rows, f"conv_id bigint, {_AUDIT_SCHEMA}"
    ).select(
        "conv_id",
        "n_turns",
        lower(F.hex("said")).alias("turns_sha256"),
        "loss_chars",
        lower(F.hex("learned")).alias("loss_sha256"),
        "formatted_chars",
        "n_tokens",
        "loss_tokens",
    )


def _reading(codec: ChatCodec, row: dict) -> tuple:
    """Return a row's transcript and loss text (both hashed if ``is_whole``), plus its counts."""
    ids, mask = row["token_ids"], row["loss_mask"]
    turns = codec.turns(ids)
    loss_text = codec.content(ids[mask])
    texts = [
        "".join(f"{role}\n{text}\n" for role, text in turns).encode(),
        loss_text.encode(),
    ]
    if row["is_whole"]:
        texts = [hashlib.sha256(text).digest() for text in texts]
    formatted = codec.encoding.decode(ids.tolist())
    return (
        *texts,
        len(turns),
        len(loss_text),
        len(formatted),
        len(ids),
        np.count_nonzero(mask),
    )


def _merge_audit_rows(rows: Iterator[dict]) -> Iterator[tuple]:
    get_counts = itemgetter(*_COUNT_COLUMNS)
    for (conv_id, is_whole), group in groupby(rows, itemgetter("conv_id", "is_whole")):
        if is_whole:
            yield from (
                (conv_id, row["said"], row["learned"], *get_counts(row))
                for row in group
            )
            continue
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = [0] * len(_COUNT_COLUMNS)
        for row in group:
            turns_hash.update(row["said"])
            loss_hash.update(row["learned"])
            totals = list(map(add, totals, get_counts(row)))
        yield conv_id, turns_hash.digest(), loss_hash.digest(), *totals


def _broadcast_ranks(spark: SparkSession, chat_format: ChatFormat) -> Broadcast:
    return spark.sparkContext.broadcast(chat_format.ranks())


def _iter_batch_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Iterate over rows as dicts, with lists as NumPy arrays to avoid a Python object per token."""
    columns = (
        (
            column.to_numpy(zero_copy_only=False)
            if pa.types.is_list(column.type)
            else column.to_pylist()
        )
        for column in batch.columns
    )
    names = batch.column_names
    return (dict(zip(names, values)) for values in zip(*columns))


def _map_partition_rows(rows: DataFrame, partition_fn, schema_ddl: str) -> DataFrame:
    """Apply a generator function that yields tuples to each partition's rows, in order."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
            for row in _iter_batch_rows(batch.slice(start, _ROWS_PER_BATCH))
        )
        for output_rows in batched(partition_fn(input_rows), _ROWS_PER_BATCH):
            yield pa.record_batch(
                [list(column) for column in zip(*output_rows)], schema=arrow_schema
            )

    return rows.mapInArrow(map_batches, schema)
