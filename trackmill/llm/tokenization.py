"""Public tokenizers, applied to texts of any length.

Texts are cut at boundaries that no token crosses. Most of the resulting pieces are common words, so
each worker remembers their ids and hands only unseen pieces to the tokenizer's library.
"""

import os
import re
from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from trackmill.llm.arrays import (
    balanced_slices,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from trackmill.llm.texts import TextBatch

_ENCODE_BATCH_BYTES = 1 << 15
_REMEMBERED_IDS = 1 << 23

# Between them, the first bytes of all white space beyond ASCII and of SentencePiece's space mark.
_TWO_BYTE_LEAD = 0xC2
_THREE_BYTE_LEADS = range(0xE1, 0xE4)
# The characters with this first byte are letters, but for the multiplication and division signs.
_ACCENTED_LEAD, _DIVISION_SIGN_END = "÷".encode()

# The punctuation that is not used within contractions or special tokens.
_PUNCTUATION = b'!"#$%&()*+,.:;=?@'

_PROBE_TEXT = "It's a probe, of 12 words:\nÉtude  two\n\n(語 x) 'll end.\nNow - 3 4 ! ? the end".encode()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in `folder`, by default the one that `TOKENIZER_DIR` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_json_tokenizer(path: str) -> Tokenizer:
    """A tokenizer that neither truncates nor pads, and keeps to the one core of its task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@dataclass(frozen=True)
class SplitRule:
    """A way to cut texts: at each of the `separators` that stands between two visible characters.

    Some tokenizers make the separator part of the next token. Others drop it or supply their own.
    Many also start a new token at the `marks` that follow a letter.
    """

    separators: bytes
    keeps_separator: bool
    marks: bytes = b""

    def pieces(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """The starts and ends of the pieces, in order. An empty text has none."""
        padded = np.frombuffer(b"   " + texts.data + b" ", np.uint8)
        is_separator, is_mark = (
            _byte_mask(texts, some) for some in (self.separators, self.marks)
        )
        filled = texts.lengths > 0
        firsts = texts.offsets[:-1][filled]
        lasts = texts.offsets[1:][filled]
        is_separator[firsts] = is_separator[lasts - 1] = is_mark[firsts] = False

        cuts = np.flatnonzero(is_separator)
        three_before, two_before, before, after = (
            padded[cuts + step] for step in (0, 1, 2, 4)
        )
        doubtful = (before <= ord(" ")) | (after <= ord(" "))
        doubtful |= (two_before == _TWO_BYTE_LEAD) | (after == _TWO_BYTE_LEAD)
        for lead in _THREE_BYTE_LEADS:
            doubtful |= (three_before == lead) | (after == lead)
        cuts = cuts[~doubtful]
        marks = np.flatnonzero(is_mark)
        lead = padded[marks + 1]
        lowered = padded[marks + 2] | 0x20
        is_accented = (lead == _ACCENTED_LEAD) & (lowered != _DIVISION_SIGN_END)
        marks = marks[(lowered - ord("a") < 26) | is_accented]

        starts = np.concatenate([firsts, cuts + (not self.keeps_separator), marks])
        ends = np.concatenate([lasts, cuts, marks])
        return np.sort(starts, kind="stable"), np.sort(ends, kind="stable")


def _byte_mask(texts: TextBatch, values: bytes) -> np.ndarray:
    flags = bytes(value in values for value in range(256))
    return np.frombuffer(bytearray(texts.data).translate(flags), bool)


_SPLIT_RULES = (
    SplitRule(b" \n", keeps_separator=False, marks=_PUNCTUATION),
    SplitRule(b" \n", keeps_separator=True, marks=_PUNCTUATION),
    SplitRule(b" \n", keeps_separator=False),
    SplitRule(b" \n", keeps_separator=True),
    SplitRule(b" ", keeps_separator=False),
    SplitRule(b" ", keeps_separator=True),
    SplitRule(b"", keeps_separator=True),
)


class Encoder:
    """Gives the ids of a loaded tokenizer, a `.json` file of one, or a SentencePiece `.model`.

    The ids are the library's for the whole text, without begin, end or other added tokens. This
    relies on tokens not spanning words, and a probe text shows how the vocabulary treats the space
    between them. A stretch without a safe boundary is encoded in one piece, however long it is.
    """

    def __init__(self, vocabulary: str | Tokenizer) -> None:
        self._encode_batch = _load_library_encoder(vocabulary)
        self.boundaries = next(filter(self._passes_probe, _SPLIT_RULES))
        self._forget()

    def lengths(self, texts: TextBatch) -> np.ndarray:
        """The number of tokens of each text."""
        slots, offsets = self._look_up(texts)
        return segment_sums(self._lengths[slots], offsets)

    def ids(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts laid end to end, and the offsets that delimit each text's."""
        slots, offsets = self._look_up(texts)
        lengths = self._lengths[slots]
        return (
            self._ids[concat_ranges(self._starts[slots], lengths)],
            lengths_to_offsets(lengths)[offsets],
        )

    def _look_up(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece is remembered, and the offsets that delimit each text's pieces."""
        if len(self._ids) + len(self._keys) > _REMEMBERED_IDS:
            self._forget()
        starts, ends = self.boundaries.pieces(texts)
        kinds, keys = pd.factorize(texts.hashes(starts, ends - starts), sort=True)
        examples = np.empty(len(keys), np.int64)
        examples[kinds] = np.arange(len(kinds))

        slots = np.searchsorted(self._keys, keys)
        is_new = self._keys[slots] != keys
        new, places = examples[is_new], slots[is_new]
        ids, lengths = self._encode(texts, starts[new], ends[new])
        self._keys = np.insert(self._keys, places, keys[is_new])
        self._starts = np.insert(
            self._starts, places, len(self._ids) + lengths_to_offsets(lengths)[:-1]
        )
        self._lengths = np.insert(self._lengths, places, lengths)
        self._ids = np.concatenate([self._ids, ids])
        slots += lengths_to_offsets(is_new)[:-1]
        return slots[kinds], np.searchsorted(starts, texts.offsets)

    def _encode(
        self, texts: TextBatch, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = array("I"), array("i")
        for part in balanced_slices(ends - starts, _ENCODE_BATCH_BYTES):
            pieces = texts.slices(starts[part], ends[part])
            for encoded in self._encode_batch(
                [piece.decode(errors="replace") for piece in pieces]
            ):
                ids.fromlist(encoded)
                lengths.append(len(encoded))
        return np.array(ids), np.array(lengths)

    def _passes_probe(self, boundaries: SplitRule) -> bool:
        probe = TextBatch(_PROBE_TEXT, np.array([0, len(_PROBE_TEXT)]))
        ids, _ = self._encode(probe, *boundaries.pieces(probe))
        return [ids.tolist()] == list(self._encode_batch([_PROBE_TEXT.decode()]))

    def _forget(self) -> None:
        # The greatest key stands at the end, so that every search lands on a slot.
        self._keys = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._starts, self._lengths = np.zeros(1, np.int32), np.zeros(1, np.int32)
        self._ids = np.empty(0, np.uint32)


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> Encoder:
    """This process's encoder for the file at `path`, which every executor must be able to read."""
    return Encoder(path)


def _load_library_encoder(
    vocabulary: str | Tokenizer,
) -> Callable[[list[str]], Iterable[list[int]]]:
    if isinstance(vocabulary, Tokenizer):
        return _JsonEncoder(vocabulary)
    if Path(vocabulary).suffix == ".model":
        processor = SentencePieceProcessor(model_file=vocabulary)
        return lambda pieces: processor.encode(pieces, num_threads=1)
    return _JsonEncoder(load_json_tokenizer(vocabulary))


class _JsonEncoder:
    """Encodes a batch of pieces, passing plain words straight to the tokenizer's model.

    Normalising and splitting a piece takes three times as long as the model does. For a word of
    Latin letters they only respell each letter, so that is worked out once per letter.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer, self._spelling = tokenizer, {}
        for letter in filter(str.isalpha, map(chr, range(0x250))):
            spelled = "".join(self._model_inputs(letter))
            if self._model_inputs(f"a{letter * 2}a") == [f"a{spelled * 2}a"]:
                self._spelling[ord(letter)] = spelled
        word = f"[{''.join(map(chr, self._spelling))}]+" if self._spelling else "(?!)"
        if len(spaced := self._model_inputs(" a")) == 1:
            self._spelling[ord(" ")], word = spaced[0][:-1], f" ?{word}"
        added = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        hides_added = any(
            content == " " or re.fullmatch(word, content) for content in added
        )
        self._plain = re.compile("(?!)" if hides_added else word)

    def __call__(self, pieces: list[str]) -> Iterable[list[int]]:
        plain = list(map(self._plain.fullmatch, pieces))
        others = [piece for piece, is_plain in zip(pieces, plain) if not is_plain]
        encodings = iter(
            self._tokenizer.encode_batch_fast(others, add_special_tokens=False)
        )
        tokenize = self._tokenizer.model.tokenize
        spelling = self._spelling
        for piece, is_plain in zip(pieces, plain):
            if is_plain:
                yield [token.id for token in tokenize(piece.translate(spelling))]
            else:
                yield next(encodings).ids

    def _model_inputs(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if splitter is None
            else [part for part, _ in splitter.pre_tokenize_str(text)]
        )
