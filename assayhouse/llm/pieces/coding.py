"""SentencePiece encoding and decoding for DataFrames. Partitions are processed independently, with no shuffle."""

import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.llm.common.arrays import sizes_to_offsets, iter_chunk_slices
from assayhouse.llm.common.tokenizer_files import read_tokenizer
from assayhouse.llm.common.words import build_string_array, get_bytes_and_offsets
from assayhouse.llm.common.workers import map_texts
from assayhouse.llm.pieces.model import PieceModel
from assayhouse.llm.pieces.viterbi import SharedPrefixViterbi
from assayhouse.shipping import ship_library

DEFAULT_MODEL = "piece_bpe_32k.model"

# Larger encoding batches reuse more words and prefixes, but need more memory.
_TRIE_BYTES = 2 << 20
_IDS_PER_BATCH = 1 << 17


class PieceCoder:
    """Encodes and decodes Arrow arrays using a serialized SentencePiece model."""

    def __init__(self, model_file: bytes):
        self._model = PieceModel(model_file)
        self._viterbi = SharedPrefixViterbi(self._model)
        self._surfaces = pa.array(self._model.surfaces, pa.binary())
        sorted_symbols = sorted(
            map(str.encode, self._model.symbols), key=len, reverse=True
        )
        self._symbols = (
            re.compile(b"|".join(map(re.escape, sorted_symbols)))
            if sorted_symbols
            else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as piece ids, segmenting each distinct word only once."""
        normalized = pa.array(map(self._model.mark, texts.to_pylist()), pa.string())
        words, word_offsets = _split_marked_words(normalized, self._symbols)
        order = pc.sort_indices(words.dictionary).to_numpy()
        ids, offsets = self._viterbi.segment(
            words.dictionary.take(order).to_numpy(zero_copy_only=False)
        )
        ids_by_distinct_word = pa.ListArray.from_arrays(
            offsets, pa.array(ids, pa.int32())
        ).take(np.argsort(order))
        ids_by_word = ids_by_distinct_word.take(words.indices)
        ids_by_text = pa.ListArray.from_arrays(
            ids_by_word.offsets.take(word_offsets), ids_by_word.values
        )
        return ids_by_text if self._model.byte_ids else self._join_unknown(ids_by_text)

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of piece ids into text."""
        texts = []
        prefix = b" " if self._model.marks_first_word else b""
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        for chunk in iter_chunk_slices(offsets, _IDS_PER_BATCH):
            ids = id_lists[chunk].flatten().fill_null(-1).to_numpy()
            valid_ids = np.where(
                (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unknown_id
            )
            data, piece_offsets = get_bytes_and_offsets(self._surfaces.take(valid_ids))
            split_points = piece_offsets[
                offsets[chunk.start + 1 : chunk.stop] - offsets[chunk.start]
            ]
            texts += (
                text.tobytes().removeprefix(prefix).decode(errors="replace")
                for text in np.split(data, split_points)
            )
        return pa.array(texts, pa.string())

    def _join_unknown(self, id_lists: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown ids within each text into a single unknown piece."""
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()
        is_unknown = ids == self._model.unknown_id
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = ~(is_unknown[1:] & is_unknown[:-1])
        keep_mask[offsets] = True
        return pa.ListArray.from_arrays(
            sizes_to_offsets(keep_mask)[offsets].astype(np.int32), ids[keep_mask[:-1]]
        )


def encode_pieces(
    docs: DataFrame, model_path: str | None = None, name: str = "pieces"
) -> DataFrame:
    """Add a struct column ``name`` with each full text's piece ``ids`` and a ``lossless`` round-trip flag.

    The ids match SentencePiece's output, with one exception that keeps the round trip exact: if the model does not
    normalize, a literal word marker (U+2581) is encoded as an out-of-vocabulary character rather than as a space.

    Null or empty text has no ids. All rows and other columns are preserved; an existing ``name`` column is replaced.
    """
    model_broadcast = _broadcast_model(docs, model_path)

    def encode(texts: pa.Array) -> pa.StructArray:
        coder = _get_coder(model_broadcast.value)
        ids = coder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(coder.decode(ids), texts)], ["ids", "lossless"]
        )

    result_type = "struct<ids array<int>, lossless boolean>"
    return docs.withColumn(
        name,
        map_texts(
            docs.sparkSession, encode, result_type, "text", portion_bytes=_TRIE_BYTES
        ),
    )


def decode_pieces(
    df: DataFrame, ids_col: str, model_path: str | None = None, name: str = "text"
) -> DataFrame:
    """Decode the array column ``ids_col`` into a text column ``name``.

    Null arrays are treated as empty. Control pieces decode to empty strings, null or out-of-range ids to the unknown
    piece, and invalid UTF-8 bytes to replacement characters.
    """
    model_broadcast = _broadcast_model(df, model_path)
    ship_library(df.sparkSession)

    def decode(id_lists: pa.Array) -> pa.Array:
        return _get_coder(model_broadcast.value).decode(id_lists)

    return df.withColumn(name, F.arrow_udf(decode, "string")(ids_col))


@lru_cache(maxsize=1)
def _get_coder(model_file: bytes) -> PieceCoder:
    return PieceCoder(model_file)


def _broadcast_model(df: DataFrame, model_path: str | None) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        read_tokenizer(model_path, DEFAULT_MODEL)
    )


def _split_marked_words(
    texts: pa.Array, symbol_pattern: re.Pattern[bytes] | None
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the words, with their leading spaces, and per-text offsets. Each user-defined symbol is one word."""
    data, text_offsets = get_bytes_and_offsets(texts)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    if symbol_pattern:
        for start, end in (
            match.span()
            for text_span in pairwise(text_offsets)
            for match in symbol_pattern.finditer(data, *text_span)
        ):
            is_boundary[start:end] = False
            is_boundary[start] = is_boundary[end] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_string_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, text_offsets
    )
