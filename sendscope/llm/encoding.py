"""SentencePiece encoding and decoding of a text column, row by row and without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from sendscope.llm.arrays import (
    binary_array,
    string_buffers,
    list_array,
    counts_to_offsets,
)
from sendscope.llm.batches import add_text_columns, text_slices
from sendscope.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from sendscope.llm.viterbi import Segmenter

# Words are deduplicated within a slice of this size, so each distinct word is segmented once.
MAX_SLICE_BYTES = 4 * 2**20

# The decoded text of an unknown piece.
UNKNOWN_SURFACE = " ⁇ "


def encode(docs: DataFrame, model: PieceModel, verify: bool = False) -> DataFrame:
    """Tokenize the full `text`, adding `token_ids` and `n_tokens` without BOS or EOS tokens.

    For a BPE model the ids match the SentencePiece library. For a unigram model they are a
    highest-scoring segmentation. With `verify`, the ids are also decoded, and `round_trip` reports
    whether the result equals the input. It is false if the model's normaliser changes the text, or
    if the text contains U+2581, which pieces use to represent a space.

    Null text is treated as empty and has no ids. Each input row, including duplicates, produces one
    output row. Existing columns with the same names are replaced.
    """
    output_types = {"token_ids": "array<int>", "n_tokens": "long"}
    verify_types = {"round_trip": "boolean"} if verify else {}
    return add_text_columns(
        docs, Encoder(model, verify).encode, output_types | verify_types
    )


def decode(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode `token_ids` to text, returning null for a null array.

    Null ids and control ids are skipped, and invalid UTF-8 becomes replacement characters. An id
    outside the vocabulary raises an error.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Decoder(model).decode, batches)

    return arrow_udf(decode_batches, "string")(token_ids)


class Encoder:
    """Computes the columns that `encode` adds. SentencePiece is used only for normalisation."""

    def __init__(self, model: PieceModel, verify: bool = False) -> None:
        self._model, self._verify = model, verify
        self._tools: tuple[SentencePieceProcessor, Segmenter, Decoder] | None = None

    def encode(self, texts: pa.Array) -> pa.RecordBatch:
        # Initialise lazily, so these are built once per task rather than serialized with it.
        self._tools = self._tools or (
            SentencePieceProcessor(model_proto=self._model.serialized),
            Segmenter(self._model.lattice),
            Decoder(self._model),
        )
        (processor, segmenter, decoder), batches = self._tools, []
        for rows in text_slices(texts, MAX_SLICE_BYTES, MAX_SLICE_BYTES):
            chunk = texts[rows].fill_null("")
            normalised = processor.normalize(chunk.cast(pa.binary()).to_pylist())
            ids = _segment(self._model, segmenter, pa.array(normalised, pa.binary()))
            columns = {
                "token_ids": ids,
                "n_tokens": ids.value_lengths().cast(pa.int64()),
            }
            if self._verify:
                columns["round_trip"] = pc.equal(decoder.decode(ids), chunk)
            batches.append(pa.record_batch(columns))
        return pa.concat_batches(batches)


def _segment(model: PieceModel, segmenter: Segmenter, normalised: pa.Array) -> pa.Array:
    """Segment texts into token ids.

    If no piece can cross a word boundary, all lattice paths converge there, so each word is
    segmented as an independent lane. Otherwise each text is one lane.
    """
    data, offsets = string_buffers(normalised)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    if model.splits_at_words:
        first_byte, second_byte, third_byte = SPACE_MARK.encode()
        space_offsets = np.flatnonzero(data == first_byte)
        space_offsets = space_offsets[
            (data[space_offsets + 1] == second_byte)
            & (data[space_offsets + 2] == third_byte)
        ]
        is_boundary[space_offsets[np.diff(space_offsets, prepend=-1) != 3]] = True
    boundaries = np.flatnonzero(is_boundary)

    lanes = binary_array(data, boundaries).view(pa.string()).dictionary_encode()
    lane_text = string_buffers(lanes.dictionary)[0].tobytes().decode()
    code_points = np.frombuffer(lane_text.encode("utf-32-le"), "<u4")
    lane_offsets = counts_to_offsets(pc.utf8_length(lanes.dictionary).to_numpy())
    ids_by_end = segmenter.segment(code_points, lane_offsets)
    ids = _emit_token_ids(model, ids_by_end, code_points, lane_offsets).take(
        lanes.indices
    )
    return list_array(
        ids.values, ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
    )


def _emit_token_ids(
    model: PieceModel,
    ids_by_end: np.ndarray,
    code_points: np.ndarray,
    offsets: np.ndarray,
) -> pa.Array:
    """Return the token ids of each lane.

    Unknown characters use byte fallback if the model supports it. Otherwise each run of them
    collapses to a single unknown id.
    """
    is_unknown = ids_by_end == model.lattice.unknown
    token_counts = (ids_by_end >= 0).astype(np.int64)
    if len(model.byte_ids):
        token_counts[is_unknown] += np.searchsorted(
            [0x7F, 0x7FF, 0xFFFF], code_points[is_unknown]
        )
        unknown_bytes = code_points[is_unknown].tobytes().decode("utf-32-le").encode()
        ids = np.repeat(ids_by_end, token_counts)
        ids[ids == model.lattice.unknown] = model.byte_ids[
            np.frombuffer(unknown_bytes, np.uint8)
        ]
    else:
        follows_unknown = np.append(False, is_unknown)
        follows_unknown[offsets] = False
        token_counts[is_unknown & follows_unknown[:-1]] = 0
        ids = np.repeat(ids_by_end, token_counts)
    return list_array(ids, counts_to_offsets(token_counts)[offsets])


class Decoder:
    """Decodes lists of token ids to text."""

    def __init__(self, model: PieceModel) -> None:
        def decode_piece(piece: str, piece_type: int, is_first: bool) -> bytes:
            if piece_type == PieceType.BYTE:
                return bytes.fromhex(piece[3:5])
            if piece_type == PieceType.UNKNOWN:
                return UNKNOWN_SURFACE.encode()
            if is_first and model.adds_space:
                piece = piece.removeprefix(SPACE_MARK)
            return piece.replace(SPACE_MARK, " ").encode()

        entries = list(zip(model.pieces, model.kinds.tolist(), strict=True))
        self._silent = model.kinds == PieceType.CONTROL
        self._surfaces = pa.array(
            [
                decode_piece(*entry, is_first)
                for is_first in (False, True)
                for entry in entries
            ]
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        flat_ids = token_ids.flatten()
        ids = flat_ids.fill_null(0).to_numpy()
        if ((ids < 0) | (ids >= len(self._silent))).any():
            raise ValueError("A token id lies outside the vocabulary")
        has_text = (
            flat_ids.is_valid().to_numpy(zero_copy_only=False) & ~self._silent[ids]
        )
        offsets = counts_to_offsets(has_text)[
            counts_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ]
        ids = ids[has_text]
        ids[offsets[:-1][np.diff(offsets) > 0]] += len(self._silent)
        data, byte_offsets = string_buffers(self._surfaces.take(ids))
        encoded = binary_array(data, byte_offsets[offsets]).to_pylist()
        texts = pa.array(
            [text.decode(errors="replace") for text in encoded], pa.string()
        )
        return pc.if_else(token_ids.is_valid(), texts, None)
