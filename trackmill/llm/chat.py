"""Chat formatting with loss masks aligned by byte offsets.

Each conversation is rendered and tokenized once. The spans of the turns to train on are then mapped
to tokens by binary search over the token offsets. Template markers are special tokens, so no token
crosses the boundary of a turn's content.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from trackmill.llm.arrays import lengths_to_offsets, concat_ranges
from trackmill.llm.batches import Columns, map_partitions
from trackmill.llm.texts import TextBatch, to_list_array
from trackmill.llm.tokenization import Encoder, load_json_tokenizer
from trackmill.operators.scans import BLOCK, split_hot_keys

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>"

Turn = tuple[str, str]

_TURN = re.compile(f"{TURN_START}(.*?){TEXT_START}(.*?){TURN_END}", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_BATCH_CHARS = 1 << 20
_AUDIT_BATCH_SIZE = 4096
_FORMATTED_SCHEMA = (
    "conv_id long, part long, is_whole boolean, text string, ids array<int>,"
    " loss_mask array<boolean>"
)
_AUDIT_TYPE = (
    "struct<n_turns: long, turns_sha256: string, loss_chars: long, loss_sha256: string,"
    " formatted_chars: long>"
)
_READ_BACK_SCHEMA = (
    f"conv_id long, part long, text string, loss string, audit {_AUDIT_TYPE}"
)


class ChatFormat:
    """The chat template `<turn>role<text>content</turn>` and its byte-level tokenizer.

    The three markers are appended to the vocabulary as special tokens. To prevent turn injection,
    any marker or special token in a role or content is escaped with a backslash after its first
    character, and literal backslashes are doubled.
    """

    def __init__(self, tokenizer_path: str) -> None:
        self._tokenizer = load_json_tokenizer(tokenizer_path)
        self._tokenizer.add_special_tokens([TURN_START, TEXT_START, TURN_END])
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        special_tokens = [token.content for token in added_tokens if token.special]
        prefix_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in special_tokens
        )
        self._unsafe = re.compile("|".join([r"\\", *prefix_patterns]))

    def escape(self, text: str) -> str:
        """Escape special tokens and backslashes so that `unescape` can restore the text."""
        return self._unsafe.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse `escape` for one escaped text or a concatenation of several."""
        return _ESCAPED.sub(r"\1", text)

    def render(
        self, turns: Iterable[Turn], loss_roles: Sequence[str]
    ) -> tuple[str, np.ndarray]:
        """Return the formatted text and the UTF-8 byte spans of the content from `loss_roles`."""
        parts, spans, offset = [], [], 0
        for role, text in turns:
            header = f"{TURN_START}{self.escape(role)}{TEXT_START}".encode()
            start = offset + len(header)
            content = self.escape(text).encode()
            if role in loss_roles:
                spans.append((start, start + len(content)))
            parts.append(header + content + TURN_END.encode())
            offset += len(parts[-1])
        return b"".join(parts).decode(), np.array(spans, np.int64).reshape(-1, 2)

    def encode(self, text: str, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a formatted text's token ids and a loss mask marking the tokens within `spans`."""
        return self.encode_batch([text], [spans])[:2]

    def encode_batch(
        self, texts: Sequence[str], spans: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids and loss masks of `texts`, with per-text offsets."""
        batch = TextBatch.of(pa.array(texts, pa.large_string()))
        ids, offsets = self._encoder.ids(batch)
        token_starts = lengths_to_offsets(self._token_bytes[ids])
        if not np.array_equal(token_starts[offsets], batch.offsets):
            raise ValueError(
                "loss masks need a byte-level tokenizer that keeps every byte"
            )
        batch_spans = np.concatenate(
            [text_spans + start for text_spans, start in zip(spans, batch.offsets)]
        )
        mask_starts, mask_ends = np.searchsorted(token_starts, batch_spans.T)
        mask = np.zeros(len(ids), bool)
        mask[concat_ranges(mask_starts, mask_ends - mask_starts)] = True
        return ids.astype(np.int32), mask, offsets

    def parse(self, text: str) -> list[Turn]:
        """Parse a formatted text into (role, content) turns."""
        return [
            (self.unescape(role), self.unescape(content))
            for role, content in _TURN.findall(text)
        ]

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids to text, keeping special tokens."""
        return self._tokenizer.decode(ids, skip_special_tokens=False)

    @cached_property
    def _encoder(self) -> Encoder:
        return Encoder(self._tokenizer)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte lengths indexed by token id. A byte-level vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(token.content.encode())
        return lengths


@lru_cache(maxsize=1)
def _get_worker_chat_format(tokenizer_path: str) -> ChatFormat:
    return ChatFormat(tokenizer_path)


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    loss_roles: Sequence[str] = ("assistant",),
    part_chars: int = 1 << 19,
) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into training examples.

    The result has `conv_id`, the formatted `text`, its token `ids`, and a `loss_mask` covering
    exactly the content from `loss_roles`. `tokenizer_path` points to a byte-level `.json` file.
    Each conversation produces one row with `is_whole` set, unless it exceeds `part_chars` or has
    too many turns for one task. It is then split at turn boundaries into rows ordered by `part`.

    Turns are ordered by `turn`, `role` and `text`, with nulls last. A null role or text is treated
    as empty, duplicate rows are kept as separate turns, and null ids form a single conversation.
    """
    sort_keys = {"turn": col("turn").cast("long")}
    sort_keys |= {
        name: make_valid_utf8(col(name).cast("string")) for name in ("role", "text")
    }
    rows = turns.select(
        col("conv_id").cast("long"),
        *(sort_keys[name].alias(name) for name in sort_keys),
    )
    with_null_flags = rows.withColumns(
        {f"no_{name}": col(name).isNull() for name in sort_keys}
    )
    sort_cols = [column for name in sort_keys for column in (f"no_{name}", name)]
    with_blocks = split_hot_keys(with_null_flags, ["conv_id"], sort_cols)
    sorted_turns = with_blocks.repartition("conv_id", BLOCK).sortWithinPartitions(
        "conv_id", BLOCK, *sort_cols
    )

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chat_format = _get_worker_chat_format(tokenizer_path)
        buffer = []
        buffered_chars = 0
        for *part_metadata, part_turns in _iter_conversation_parts(batches, part_chars):
            text, spans = chat_format.render(part_turns, loss_roles)
            buffer.append((*part_metadata, text, spans))
            buffered_chars += len(text)
            if buffered_chars >= _BATCH_CHARS:
                yield _example_columns(chat_format, buffer)
                buffer, buffered_chars = [], 0
        if buffer:
            yield _example_columns(chat_format, buffer)

    return map_partitions(
        sorted_turns.select("conv_id", BLOCK, "role", "text"),
        build_examples,
        _FORMATTED_SCHEMA,
    )


def audit_conversations(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Compute counts and checksums to reconcile formatted conversations with their source.

    For each `conv_id`, `n_turns` and `turns_sha256` (over role, newline, text, newline per turn)
    come from parsing the text. `loss_chars` and `loss_sha256` come from decoding the token ids
    selected by the loss mask. `formatted_chars` is the text length. Text is shuffled only for
    multi-part conversations, whose parts are hashed incrementally.
    """

    def decode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chat_format = _get_worker_chat_format(tokenizer_path)
        for batch in batches:
            ids_and_masks = zip(batch["ids"], batch["loss_mask"])
            loss_ids = (
                ids.values.filter(mask.values).to_pylist()
                for ids, mask in ids_and_masks
            )
            rows = batch.select(["conv_id", "part", "is_whole", "text"]).to_pylist()
            for row, loss_text in zip(rows, map(chat_format.decode, loss_ids)):
                row.update(loss=loss_text, audit=None)
                if row["is_whole"]:
                    row.update(
                        audit=_audit_conversation(chat_format, [row]),
                        text=None,
                        loss=None,
                    )
            yield _rows_to_columns(rows)

    def iter_audits(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            first_part = next(parts)
            audit = first_part["audit"] or _audit_conversation(
                _get_worker_chat_format(tokenizer_path), chain([first_part], parts)
            )
            yield {"conv_id": conv_id, "audit": audit}

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(_rows_to_columns, batched(iter_audits(batches), _AUDIT_BATCH_SIZE))

    parts = map_partitions(formatted, decode_parts, _READ_BACK_SCHEMA)
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    audits = map_partitions(
        sorted_parts, audit_partition, f"conv_id long, audit {_AUDIT_TYPE}"
    )
    return audits.select("conv_id", "audit.*")


def _rows_to_columns(rows: Sequence[dict]) -> Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _iter_conversation_parts(
    batches: Iterable[pa.RecordBatch], part_chars: int
) -> Iterator[tuple[int | None, int, bool, list[Turn]]]:
    """Group sorted (conv_id, block, role, text) rows into (conv_id, part, is_whole, turns)."""
    for (conv_id, block), rows in groupby(_rows(batches), itemgetter(0, 1)):
        part, turns, n_chars = (block or 0) << 32, [], 0
        for _, _, role, text in rows:
            if n_chars >= part_chars:
                yield conv_id, part, False, turns
                part, turns, n_chars = part + 1, [], 0
            turns.append((role or "", text or ""))
            n_chars += sum(map(len, (*turns[-1], TURN_START, TEXT_START, TURN_END)))
        yield conv_id, part, block is None and part == 0, turns


def _example_columns(chat_format: ChatFormat, rendered: list[tuple]) -> Columns:
    conv_ids, parts, is_whole, texts, spans = zip(*rendered)
    ids, mask, offsets = chat_format.encode_batch(texts, spans)
    return {
        "conv_id": conv_ids,
        "part": parts,
        "is_whole": is_whole,
        "text": texts,
        "ids": to_list_array(offsets, ids),
        "loss_mask": to_list_array(offsets, mask),
    }


def _audit_conversation(chat_format: ChatFormat, parts: Iterable[dict]) -> dict:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns, loss_text = chat_format.parse(part["text"]), chat_format.unescape(
            part["loss"]
        )
        turns_digest.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_digest.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_digest.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_digest.hexdigest(),
        "formatted_chars": formatted_chars,
    }
