"""Encode text to SentencePiece token ids and decode ids back to text."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from sentencepiece import SentencePieceProcessor

from duedesk.llm.arrays import as_strings, flatten, split_at
from duedesk.llm.frames import expand_struct
from duedesk.llm.piece_model import SPACE_MARK, PieceType, Piece, PieceModel
from duedesk.llm.tasks import apply_per_chunk, utf8_bytes
from duedesk.llm.viterbi import Segmenter
from duedesk.llm.words import WordCache

# Decoded text of the unknown piece.
UNKNOWN_TEXT = " ⁇ "


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenise each row's full ``text``, adding ``ids`` and ``lossless`` (whether the text round-trips).

    Encoding is lossy if the model's normalisation changes the text, if the text contains ``SPACE_MARK``,
    or if it has an out-of-vocabulary character and the model has no byte fallback. Null or empty text
    gives no ids. Existing columns with the same names are replaced. Rows are encoded independently, so
    duplicate rows and nulls in other columns pass through, and empty input gives an empty result.
    """
    schema = "ids array<int>, lossless boolean"
    return expand_struct(
        docs,
        apply_per_chunk(
            docs.sparkSession, PieceCodec(model).encode, schema, utf8_bytes("text")
        ),
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing column of that name.

    A null or empty list decodes to an empty string, and control ids are skipped. Null and
    out-of-vocabulary ids are treated as the unknown piece. Invalid UTF-8 bytes become U+FFFD.
    """
    ids = coalesce(col("ids").cast("array<long>"), F.array())
    return expand_struct(
        df,
        apply_per_chunk(df.sparkSession, PieceCodec(model).decode, "text string", ids),
    )


class PieceCodec:
    """Encodes and decodes chunks of rows. Lookup tables are built lazily on the worker."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._unknown_id = next(
            piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == PieceType.UNKNOWN
        )

    def encode(self, texts: pa.Array) -> list:
        originals = as_strings(texts)
        normalised = [
            self._normaliser.normalize(text).replace(SPACE_MARK, " ")
            for text in originals
        ]
        values, row_offsets = self._words(pa.array(normalised, pa.large_string()))
        ids = pa.ListArray.from_arrays(row_offsets, values)
        return [
            ids,
            [decoded == text for decoded, text in zip(self.decode(ids)[0], originals)],
        ]

    def decode(self, id_lists: pa.ListArray) -> list[list[str]]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        row_offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        data, byte_offsets = flatten(self._surfaces.take(ids))
        dummy_prefix = " " if self._model.adds_space else ""
        return [
            [
                text.removeprefix(dummy_prefix)
                for text in as_strings(split_at(data, byte_offsets[row_offsets]))
            ]
        ]

    def _ids_of(self, words: list[str]) -> Iterator[bytes]:
        piece_ids, byte_ids = self._ids_by_kind
        for word in words:
            ids = []
            for piece in self._segmenter(word):
                if piece in piece_ids:
                    ids.append(piece_ids[piece])
                elif byte_ids:
                    ids.extend(byte_ids[f"<0x{byte:02X}>"] for byte in piece.encode())
                elif ids[-1:] != [self._unknown_id]:
                    ids.append(self._unknown_id)
            yield array("i", ids).tobytes()

    @cached_property
    def _normaliser(self) -> SentencePieceProcessor:
        """The sentencepiece processor, used only to apply the model's precompiled character map."""
        return SentencePieceProcessor(model_proto=self._model.serialised)

    @cached_property
    def _ids_by_kind(self) -> list[dict[str, int]]:
        vocab = list(enumerate(self._model.pieces))
        return [
            {piece.text: piece_id for piece_id, piece in vocab if piece.kind == kind}
            for kind in (PieceType.NORMAL, PieceType.BYTE)
        ]

    @cached_property
    def _segmenter(self) -> Segmenter:
        scores = {
            piece.text: piece.score
            for piece in self._model.pieces
            if piece.kind == PieceType.NORMAL
        }
        return Segmenter(scores, self._model.merging)

    @cached_property
    def _words(self) -> WordCache:
        """A word cache that splits text at byte boundaries that no piece spans.

        Every segmentation breaks at these boundaries, so the parts can be segmented independently.
        """
        piece_ids, byte_ids = self._ids_by_kind
        can_split = np.zeros((256, 256), bool)
        # A run of unknown characters encodes as one unknown piece; splitting it would produce two.
        can_split[
            :, [code for code in range(128) if byte_ids or chr(code) in piece_ids]
        ] = True
        for prev_byte, next_byte in {
            pair for piece in piece_ids for pair in pairwise(piece.encode())
        }:
            can_split[prev_byte, next_byte] = False
        return WordCache(self._ids_of, np.int32, can_split)

    @cached_property
    def _surfaces(self) -> pa.Array:
        return pa.array(map(_surface_bytes, self._model.pieces), pa.large_binary())


def _surface_bytes(piece: Piece) -> bytes:
    if piece.kind == PieceType.BYTE:
        return bytes([int(piece.text.strip("<>"), 16)])
    return (
        {PieceType.CONTROL: "", PieceType.UNKNOWN: UNKNOWN_TEXT}
        .get(piece.kind, piece.text)
        .encode()
    )
