"""Byte-level BPE encoding and decoding with SentencePiece, using a merge ranks file.

SentencePiece merges the adjacent pair of characters whose piece scores highest; byte-level BPE merges the pair of
bytes with the lowest rank. Mapping each byte to one character and each token to a piece scored by its negated rank,
with normalization disabled, therefore produces the same merges. No training is needed.
"""

import base64
import codecs
import struct
from collections.abc import Callable, Iterator, Mapping
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor as Model

from studylake.errors import SettingError
from studylake.llm.batches import iter_chunks
from studylake.llm.documents import get_tokenizer_path, text_or_empty

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# The pre-tokenization pattern used to train the default ranks.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map bytes to the characters starting at U+0100, which have no special meaning in SentencePiece.
_BYTE_TO_CHAR = "".join(chr(0x100 + byte) for byte in range(256))
_CHAR_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_TO_CHAR)}
# This piece never merges, so a single call can encode several pre-tokens independently.
_SEPARATOR = "|"
_PRE_TOKENS_PER_CALL = 16
_CHUNK_BYTES = 3 * 2**20


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a file with one base64 token and its rank per line. Defaults to `DEFAULT_RANKS_FILE` in `TOKENIZER_DIR`."""
    file = Path(path or get_tokenizer_path(DEFAULT_RANKS_FILE))
    lines = [line.split() for line in file.read_bytes().splitlines() if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def serialize_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialize a SentencePiece `ModelProto` with ranks as token ids. `<unk>` and the separator come last."""
    if sorted(ranks.values()) != list(range(len(ranks))) or any(
        bytes([byte]) not in ranks for byte in range(256)
    ):
        raise SettingError(
            "The ranks must count up from 0 without a gap and include every single byte."
        )

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return _encode_protobuf_message(
            {1: _encode_protobuf_message({1: text.encode(), 2: score, 3: piece_type})}
        )

    normal, unknown, bpe = 1, 2, 2
    pieces = [
        encode_piece(_token_to_piece(token), -float(ranks[token]), normal)
        for token in sorted(ranks, key=ranks.get)
    ]
    pieces += [
        encode_piece("<unk>", 0.0, unknown),
        encode_piece(_SEPARATOR, 0.0, normal),
    ]
    # TrainerSpec fields: model_type, vocab_size.
    # NormalizerSpec fields: name, add_dummy_prefix, remove_extra_whitespaces, escape_whitespaces.
    trainer_spec = _encode_protobuf_message({3: bpe, 4: len(ranks) + 1})
    normalizer_spec = _encode_protobuf_message(
        {1: b"identity", 3: False, 4: False, 5: False}
    )
    return b"".join(
        [*pieces, _encode_protobuf_message({2: trainer_spec, 3: normalizer_spec})]
    )


class ByteTokenizer:
    """Encodes and decodes columns with a byte-level BPE vocabulary. There are no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN):
        self.model = serialize_model(ranks)
        self.split_pattern = split_pattern

    def encode(self, text: Column) -> Column:
        """Encode text as token ids, or an empty array if null. Each split pattern match is encoded independently."""
        return self._apply(self._encode_texts, F.make_valid_utf8(text), "array<int>")

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes, which may end mid-character. Return null if any id is null or unknown."""
        return self._apply(_decode_lists, ids, "binary")

    def round_trip(self, text: Column) -> Column:
        """Return a struct of the text's token `ids` and their `decoded` bytes. Uses one Python worker, not two."""

        def encode_and_decode(texts: pa.Array, model: Model) -> pa.Array:
            ids = self._encode_texts(texts, model)
            return pa.StructArray.from_arrays(
                [ids, _decode_lists(ids, model)], ["ids", "decoded"]
            )

        return self._apply(
            encode_and_decode,
            F.make_valid_utf8(text),
            "struct<ids: array<int>, decoded: binary>",
        )

    def _apply(
        self,
        convert: Callable[[pa.Array, Model], pa.Array],
        column: Column,
        result_type: str,
    ) -> Column:
        def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = Model(model_proto=self.model)
            for batch in batches:
                yield convert(batch, model)
                pa.default_memory_pool().release_unused()

        return F.arrow_udf(convert_batches, result_type)(column)

    def _encode_texts(self, texts: pa.Array, model: Model) -> pa.ListArray:
        pre_tokenize = regex.compile(self.split_pattern).findall

        def encode(segments: pa.Array) -> pa.ListArray:
            pre_tokens = pa.array(
                map(pre_tokenize, segments.to_pylist()), pa.list_(pa.string())
            )
            return _encode_deduplicated(
                pre_tokens, lambda distinct: _encode_pre_tokens(distinct, model)
            )

        # The default pattern starts a new match at the space before a word, so it can run once per distinct word.
        by_word = self.split_pattern == SPLIT_PATTERN
        chunks = iter_chunks(texts.fill_null(""), _CHUNK_BYTES)
        return pa.concat_arrays(
            [
                (
                    _encode_deduplicated(_split_before_words(chunk), encode)
                    if by_word
                    else encode(chunk)
                )
                for chunk in chunks
            ]
        )


def encode_documents(docs: DataFrame, tokenizer: ByteTokenizer) -> DataFrame:
    """Add `token_ids` and `n_tokens` columns for each text. Use `tokenizer.decode` to recover the text.

    All rows and other columns are preserved, and identical texts get identical ids. Ties between merges of equal
    rank resolve to the leftmost pair. Null or empty text has no tokens, long text is never truncated, and empty
    input produces an empty result.
    """
    encoded = docs.withColumn("token_ids", tokenizer.encode(text_or_empty()))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


def _split_before_words(texts: pa.Array) -> pa.ListArray:
    """Split each text before every space followed by a non-whitespace ASCII or two-byte UTF-8 character."""
    texts = pa.concat_arrays([texts.cast(pa.string())])
    _, offsets, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
    data = np.frombuffer(data_buffer, np.uint8, offsets[-1])
    starts_word = (data > 0x20) & (data < 0x80) | (data >= 0xC3) & (data < 0xE0)
    boundaries = np.sort(
        np.r_[offsets, np.flatnonzero((data[:-1] == 0x20) & starts_word[1:])]
    ).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, offsets).astype(np.int32), segments
    )


def _encode_pre_tokens(pre_tokens: pa.Array, model: Model) -> pa.ListArray:
    pieces = [
        _token_to_piece(pre_token)
        for pre_token in pre_tokens.cast(pa.binary()).to_pylist()
    ]
    encoded_batches = (
        model.encode(_SEPARATOR.join([*batch, ""]))
        for batch in batched(pieces, _PRE_TOKENS_PER_CALL)
    )
    ids = np.fromiter(chain.from_iterable(encoded_batches), np.int32)
    ends = np.flatnonzero(ids == model.piece_to_id(_SEPARATOR))
    merged = pa.ListArray.from_arrays(
        np.r_[0, ends - np.arange(len(ends))].astype(np.int32), np.delete(ids, ends)
    )
    # A pre-token found in the vocabulary encodes as a single token even if no sequence of merges produces it.
    vocab_ids = np.array(model.piece_to_id(pieces), np.int32)
    singletons = pa.ListArray.from_arrays(
        np.arange(len(vocab_ids) + 1, dtype=np.int32), vocab_ids
    )
    return pa.concat_arrays([merged, singletons]).take(
        np.arange(len(vocab_ids)) + len(vocab_ids) * (vocab_ids != model.unk_id())
    )


def _decode_lists(lists: pa.ListArray, model: Model) -> pa.Array:
    is_known = pc.and_(
        pc.greater_equal(lists.values, 0), pc.less(lists.values, model.unk_id())
    )
    ids = pc.if_else(is_known, lists.values, None).dictionary_encode()
    tokens = pa.array(
        map(_piece_to_token, model.id_to_piece(ids.dictionary.to_pylist())), pa.binary()
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(
            lists.offsets, tokens.take(ids.indices), mask=lists.is_null()
        ),
        b"",
    )


def _encode_deduplicated(
    lists: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the concatenated token ids for each list of texts, encoding each distinct text only once."""
    texts = lists.values.dictionary_encode()
    ids = encode(texts.dictionary).take(texts.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(lists.offsets), ids.values)


def _token_to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_TO_CHAR)[0]


def _piece_to_token(piece: str) -> bytes:
    return piece.translate(_CHAR_TO_BYTE).encode("latin-1")


def _encode_protobuf_message(fields: Mapping[int, bytes | float | int]) -> bytes:
    """Encode a mapping of field numbers to values in the protobuf wire format."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(value)),
                value,
            ]
        elif isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
    return b"".join(parts)


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 0x80
        else bytes([number & 0x7F | 0x80]) + _encode_varint(number >> 7)
    )
