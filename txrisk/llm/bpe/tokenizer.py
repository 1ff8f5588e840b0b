"""Encode and decode text columns with a ranked BPE vocabulary."""

import base64
import hashlib
import os
from array import array
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from txrisk.llm.bpe.transducer import Transducer, recover_merges
from txrisk.llm.bpe.utf8 import IncrementalUtf8Decoder
from txrisk.llm.columns import utf8_bytes
from txrisk.session import distribute_package

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for the default vocabulary. It splits text into pieces that are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_PIECES = 2**18
_MAX_CACHED_PIECE_LENGTH = 64
_IDS_PER_CHUNK = 4096


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a file with one base64 token and its rank per line. Defaults to `DEFAULT_RANK_FILE` in `$TOKENIZER_DIR`."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    entries = (line.split() for line in file.read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class _PieceCache(dict):
    """A bounded cache of packed token ids for recent short pieces. A cache miss encodes the piece."""

    def __init__(self, transducer: Transducer):
        self._transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        packed_ids = array("i", self._transducer.encode(piece.encode())).tobytes()
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed_ids
        return packed_ids


class Codec:
    """Executor-side encoder and decoder. Each worker lazily builds its own bounded caches."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._merges = recover_merges(ranks)
        self._pattern = regex.compile(pattern)

    @cached_property
    def transducer(self) -> Transducer:
        """The transducer that encodes each piece."""
        return Transducer(self._ranks, self._merges)

    @cached_property
    def _encoded_pieces(self) -> _PieceCache:
        return _PieceCache(self.transducer)

    @cached_property
    def _spellings(self) -> np.ndarray:
        """Lookup table from token id to bytes, with a final entry for all out-of-vocabulary ids."""
        id_to_bytes = np.full(
            max(self._ranks.values()) + 2, "\N{REPLACEMENT CHARACTER}".encode(), object
        )
        for token, rank in self._ranks.items():
            id_to_bytes[rank] = token
        return id_to_bytes

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token ids."""
        pieces = self._pattern.findall(text, concurrent=False)
        return np.frombuffer(
            b"".join(map(self._encoded_pieces.__getitem__, pieces)), np.int32
        )

    def decode_stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the text completed by each chunk of token ids, then flush any buffered bytes."""
        decoder = IncrementalUtf8Decoder()
        unknown_id = len(self._spellings) - 1
        for chunk in chunks:
            ids = np.asarray(chunk)
            indices = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
                np.intp
            )
            yield decoder.feed(b"".join(self._spellings[indices].tolist()))
        yield decoder.finish()

    def decode(self, ids: Sequence[int]) -> str:
        """Decode a complete sequence of token ids."""
        return "".join(
            self.decode_stream(
                ids[i : i + _IDS_PER_CHUNK] for i in range(0, len(ids), _IDS_PER_CHUNK)
            )
        )


class BpeTokenizer:
    """Column functions for one vocabulary, which is broadcast once; its size does not depend on the data.

    Rows are processed independently and without truncation, so duplicate rows get identical results, empty input
    stays empty, and column names cannot collide. Special tokens are not recognized and are encoded as ordinary text.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks_path: str | None = None,
        pattern: str = SPLIT_PATTERN,
    ):
        distribute_package(spark)
        self._codec = spark.sparkContext.broadcast(
            Codec(read_ranks(ranks_path), pattern)
        )

    def encode(self, text: Column) -> Column:
        """Encode text as token ids. Null or empty text gives an empty array. Equal-rank merges apply leftmost first."""
        codec = self._codec

        @arrow_udf("array<int>")
        def encode_texts(texts: pa.Array) -> pa.Array:
            ids = [
                codec.value.encode(text.as_py().decode(errors="replace"))
                for text in texts
            ]
            return pa.array(ids, pa.list_(pa.int32()))

        return encode_texts(utf8_bytes(text))

    def decode(self, ids: Column) -> Column:
        """Decode token ids. A null array gives an empty string. Null or unknown ids and invalid UTF-8 give U+FFFD."""
        codec = self._codec

        @arrow_udf("string")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return pa.array(
                [codec.value.decode(row) for row in _iter_id_arrays(id_lists)],
                pa.string(),
            )

        return decode_ids(ids)

    def checksums(self, ids: Column) -> Column:
        """Return a struct for verifying encoded data: `n_tokens`, `ids_sha256` and `decoded_sha256`.

        The ids are hashed as little-endian 32-bit integers, and the decoded text as UTF-8.
        """
        codec = self._codec

        @arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
        def checksum_ids(id_lists: pa.Array) -> pa.Array:
            rows = list(_iter_id_arrays(id_lists))
            fields = {
                "n_tokens": pa.array(map(len, rows), pa.int64()),
                "ids_sha256": _sha256(row.astype("<u4").tobytes() for row in rows),
                "decoded_sha256": _sha256(
                    codec.value.decode(row).encode() for row in rows
                ),
            }
            return pa.StructArray.from_arrays(fields.values(), fields)

        return checksum_ids(ids)


def _iter_id_arrays(id_lists: pa.ListArray) -> Iterator[np.ndarray]:
    """Iterate over the id lists as NumPy arrays. Null ids become -1 and null lists become empty arrays."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    return (ids[end - length : end] for end, length in zip(np.cumsum(lengths), lengths))


def _sha256(contents: Iterable[bytes]) -> pa.Array:
    return pa.array(
        [hashlib.sha256(content).hexdigest() for content in contents], pa.string()
    )
