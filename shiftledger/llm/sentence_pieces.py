"""SentencePiece encoding and decoding for BPE vocabularies.

The distinct words of each batch are merged by :mod:`shiftledger.llm.merge_agenda`. The sentencepiece
library loads the model, normalises and decodes text, and validates a sample of the token ids in every batch.

Rows are processed independently and without a shuffle, so duplicate rows produce duplicate results.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shiftledger.errors import InputError
from shiftledger.llm.batches import map_in_batches
from shiftledger.llm.merge_agenda import NO_ID, BpeMerger
from shiftledger.llm.tables import with_struct_fields
from shiftledger.llm.text import null_to_empty

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Normalised text marks spaces with U+2581. A word includes its leading markers, and a newline is a separate word.
_SPACE_MARKER = "▁".encode()
_WORD_PATTERN = re.compile("▁*[^▁\n]+|▁+|\n")


def _find_word_starts(text_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a word in normalised UTF-8 text."""
    is_marker = np.logical_and.reduce(
        [
            np.roll(text_bytes, -offset) == byte
            for offset, byte in enumerate(_SPACE_MARKER)
        ]
    )
    is_newline = text_bytes == ord("\n")
    return (
        is_marker & ~np.roll(is_marker, len(_SPACE_MARKER))
        | is_newline
        | np.roll(is_newline, 1)
    )


class _Codec:
    """Per-task encoder and decoder for a model."""

    def __init__(self, model: SentencePieceModel) -> None:
        self.model = model
        self.library = processor = SentencePieceProcessor(model_proto=model.serialized)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        all_ids = range(processor.vocab_size())
        piece_to_id = {
            processor.id_to_piece(i): i
            for i in all_ids
            if not any(check(i) for check in reserved_checks)
        }
        self.agenda = BpeMerger(
            piece_to_id, np.array([processor.get_score(i) for i in all_ids])
        )
        code_point_to_id = {
            ord(piece): i for piece, i in piece_to_id.items() if len(piece) == 1
        }
        self.character_ids = np.full(max(code_point_to_id) + 2, NO_ID, np.int32)
        self.character_ids[list(code_point_to_id)] = list(code_point_to_id.values())
        # A model without byte fallback maps every byte to the unknown id.
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self.pieces_stay_in_words = all(map(_WORD_PATTERN.fullmatch, piece_to_id))
        self.begin = np.array([processor.bos_id()] * model.add_begin, np.int32)
        self.end = np.array([processor.eos_id()] * model.add_end, np.int32)

    def _encode_words(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        """Encode words, writing each id at its piece's first byte. Out-of-vocabulary characters fall back to byte ids."""
        offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1)
        text_bytes = np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])
        char_starts = np.flatnonzero(text_bytes >> 6 != 0b10)
        code_points = np.frombuffer(
            text_bytes.tobytes().decode().encode("utf-32-le"), np.int32
        )
        char_ids = self.character_ids.take(code_points, mode="clip")
        ids = np.full(len(text_bytes), NO_ID, np.int32)
        ids[char_starts] = self.agenda.merge(
            char_ids, np.diff(char_starts.searchsorted(offsets))
        )
        is_oov = np.repeat(
            char_ids == NO_ID, np.diff(char_starts, append=len(text_bytes))
        )
        ids[is_oov] = self.byte_ids[text_bytes[is_oov]]
        token_starts = np.flatnonzero(ids != NO_ID)
        return pa.LargeListArray.from_arrays(
            token_starts.searchsorted(offsets), ids[token_starts]
        )

    def _encode_texts(self, texts: list[bytes]) -> list[np.ndarray]:
        joined = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        if not joined:
            return [np.empty(0, np.int32)] * len(texts)
        is_boundary = np.append(
            _find_word_starts(np.frombuffer(joined, np.uint8))
            & self.pieces_stay_in_words,
            True,
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(joined)
        )
        distinct_words = words.dictionary_encode()
        encoded = self._encode_words(distinct_words.dictionary).take(
            distinct_words.indices
        )
        return np.split(
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[word_offsets.searchsorted(text_offsets[1:-1])],
        )

    def _finish(self, ids: np.ndarray) -> np.ndarray:
        """Collapse consecutive unknown ids into one, and add the BOS and EOS ids if enabled."""
        unk_positions = np.flatnonzero(ids == self.library.unk_id())
        ids = (
            np.delete(ids, unk_positions[1:][np.diff(unk_positions) == 1])
            if len(unk_positions)
            else ids
        )
        return np.concatenate([self.begin, ids, self.end])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        normalized = [self.library.normalize(text).encode() for text in texts]
        encoded = list(map(self._finish, self._encode_texts(normalized)))
        model = self.model
        for text, ids in zip(
            texts[:: model.check_every], encoded[:: model.check_every]
        ):
            if ids.tolist() != self.library.encode(
                text, add_bos=model.add_begin, add_eos=model.add_end
            ):
                raise InputError(
                    "the sentencepiece library encodes a text differently; is the model plain BPE?"
                )
        return encoded

    def decode(self, sequences: list) -> list[str]:
        return [self.library.decode(ids) if len(ids) else "" for ids in sequences]

    def round_trip(self, texts: list[str]) -> list[tuple[np.ndarray, str]]:
        encoded = self.encode(texts)
        return list(zip(encoded, self.decode(encoded)))


@dataclass(frozen=True)
class SentencePieceModel:
    """A serialised model that is shipped with each task, and options for adding BOS and EOS ids.

    The first text of each batch and every ``check_every``-th after it are validated against the sentencepiece
    library, and a mismatch fails the job. Set it to 1 to validate every text. Output ids always come from
    ``BpeMerger``, without subword sampling.
    """

    serialized: bytes
    add_begin: bool = False
    add_end: bool = True
    check_every: int = 8

    @classmethod
    def load(cls, path: str | Path, **options: bool | int) -> SentencePieceModel:
        return cls(Path(path).read_bytes(), **options)

    def _apply(
        self,
        get_method: Callable[[_Codec], Callable],
        values: Column,
        return_type: pa.DataType,
    ) -> Column:
        return map_in_batches(lambda: get_method(_Codec(self)), values, return_type)

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add each text's token ``ids``. A null or empty text yields only the enabled BOS and EOS ids."""
        return docs.withColumn(
            "ids",
            self._apply(
                lambda codec: codec.encode, null_to_empty(text_col), _TOKEN_IDS_TYPE
            ),
        )

    def decode(self, df: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Add the ``decoded`` text of each array of ids. Null arrays are treated as empty, and null ids are skipped."""
        sequences = F.array_compact(F.coalesce(ids_col, F.array()))
        return df.withColumn(
            "decoded", self._apply(lambda codec: codec.decode, sequences, pa.string())
        )

    def round_trip(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Run :meth:`encode` and then :meth:`decode` in a single pass through Python."""
        return_type = pa.struct({"ids": _TOKEN_IDS_TYPE, "decoded": pa.string()})
        return with_struct_fields(
            docs,
            self._apply(
                lambda codec: codec.round_trip, null_to_empty(text_col), return_type
            ),
        )
