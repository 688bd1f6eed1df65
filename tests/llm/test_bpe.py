import hashlib
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from studylake.errors import SettingError
from studylake.llm import queries
from studylake.llm.bpe import SPLIT_PATTERN, ByteTokenizer, encode_documents, read_ranks
from studylake.llm.documents import get_tokenizer_path
from tests.llm.support import column, documents, random_text
from tests.support.compare import assert_rows

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    parts = [
        *"ae 1'sÄé▁Ā\0\x1c\x85\xa0\u2028\ufeff\t\r\n淋😀",
        "<unk>",
        "<|endoftext|>",
        "e\u0301",
        "  ",
        " the",
        "'ll",
    ]
    fuzz_texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1000)]
    return [
        None,
        "",
        "a" * 20_001,
        " " * 999 + "x",
        "".join(map(chr, range(0x500))),
        random_text(rng, 50_000),
        *fuzz_texts,
    ]


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    ranks = read_ranks(get_tokenizer_path(name))
    texts = make_edge_case_texts()
    tokenizer = ByteTokenizer(ranks)
    reference = build_tiktoken_encoding(ranks)
    encoded_df = encode_documents(documents(spark, texts), tokenizer)
    rows = sorted(
        encoded_df.withColumn("decoded", tokenizer.decode(F.col("token_ids"))).collect()
    )
    assert [row.token_ids for row in rows] == [
        reference.encode_ordinary(text or "") for text in texts
    ]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]


def test_token_unreachable_by_merges_matches_whole_pre_token(spark):
    ranks = SINGLE_BYTE_RANKS | {b"abc": 256, b"aa": 257}
    texts = ["abc", "abcd", "aaa"]
    ids = column(
        encode_documents(documents(spark, texts), ByteTokenizer(ranks)), "token_ids"
    )
    assert (
        ids
        == [[256], [97, 98, 99, 100], [257, 97]]
        == build_tiktoken_encoding(ranks).encode_ordinary_batch(texts)
    )


def test_invalid_token_ids_decode_to_null(spark):
    ids_df = spark.createDataFrame(
        enumerate([[195], [], None, [1, None], [-1], [256]]),
        "doc_id int, ids array<int>",
    )
    decoded_df = ids_df.withColumn(
        "bytes", ByteTokenizer(SINGLE_BYTE_RANKS).decode(F.col("ids"))
    )
    assert column(decoded_df, "bytes") == [b"\xc3", b"", None, None, None, None]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(SettingError):
        ByteTokenizer({b"a": 0})


def test_round_trip_report_hashes_token_ids_and_decoded_bytes(spark, tmp_path):
    documents(spark, ["Hello world", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    ids_sha, text_sha, empty_sha = (
        hashlib.sha256(value).hexdigest()
        for value in (b"15496 995", b"Hello world", b"")
    )
    assert_rows(
        queries.token_round_trip(spark, str(tmp_path)),
        [(0, 2, ids_sha, text_sha), (1, 0, empty_sha, empty_sha)],
    )
