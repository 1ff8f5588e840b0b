"""Tests for byte-pair encoding and decoding."""

import codecs
import hashlib
import os
import struct
from itertools import pairwise

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_prose,
    make_texts_df,
    with_conflicting_columns,
)
from txrisk.frames import create_small_df
from txrisk.llm import queries
from txrisk.llm.bpe import BpeTokenizer
from txrisk.llm.bpe.tokenizer import SPLIT_PATTERN, Codec, read_ranks
from txrisk.llm.bpe.transducer import START_STATE, Transducer, recover_merges
from txrisk.llm.bpe.utf8 import IncrementalUtf8Decoder
from txrisk.sources.tables import read_table

BYTE_RANKS = {bytes([value]): value for value in range(256)}
EDGE_CASE_TEXT = st.text(
    "aaeeinrst0 '\n\t-=.\x1c\x85\xa0\xe9\N{HIRAGANA LETTER NO}\N{GRINNING FACE}"
)
UTF8_BOUNDARY_BYTES = st.sampled_from(
    b"a\x80\x8f\x90\x9f\xa0\xbf\xc1\xc2\xe0\xe1\xed\xf0\xf1\xf4\xf5"
)


def make_reference_encoding(ranks):
    return tiktoken.Encoding(
        "yardstick", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def codec_and_yardstick(request):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], request.param))
    return Codec(ranks), make_reference_encoding(ranks)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return BpeTokenizer(spark)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    EDGE_CASE_TEXT | st.text(st.characters(exclude_categories=["Cn", "Cs"])),
    st.integers(1, 40),
)
def test_encoding_matches_tiktoken_and_round_trips(
    codec_and_yardstick, text, n_repeats
):
    codec, reference = codec_and_yardstick
    ids = codec.encode(text * n_repeats)
    assert (
        ids.tolist() == reference.encode_ordinary(text * n_repeats)
        and codec.decode(ids) == text * n_repeats
    )


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.text("abc", min_size=2, max_size=60),
    st.lists(st.integers(0, 60), max_size=20),
    st.text("abc", max_size=60),
)
def test_transducer_matches_tiktoken_for_arbitrary_merges_with_arc_eviction(
    sample, merge_positions, text
):
    ranks = dict(BYTE_RANKS)
    for position in merge_positions:
        reference = make_reference_encoding(ranks)
        if pairs := list(
            pairwise(reference.decode_tokens_bytes(reference.encode_ordinary(sample)))
        ):
            ranks[b"".join(pairs[position % len(pairs)])] = len(ranks)
    transducer = Transducer(ranks, recover_merges(ranks), max_arcs=5)
    assert transducer.encode(text.encode()) == make_reference_encoding(
        ranks
    ).encode_ordinary(text)


@pytest.mark.parametrize(
    "run",
    ["a" * 3000, "=" * 3000, "".join(filter(str.isalpha, generate_prose(1, 600)))],
    ids=len,
)
def test_tokens_are_emitted_after_a_bounded_lookahead(codec_and_yardstick, run):
    codec, reference = codec_and_yardstick
    ids, state = [], START_STATE
    for character in run:
        emitted, state = codec.transducer.advance(state, character.encode())
        ids += emitted
        assert len(state) <= 256
    assert ids + codec.transducer.finish(state) == reference.encode_ordinary(run)


def test_recover_merges_rejects_invalid_vocabulary():
    for ranks in ({b"a": 0}, BYTE_RANKS | {b"abc": 256}):
        with pytest.raises(ValueError):
            recover_merges(ranks)


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(st.lists(UTF8_BOUNDARY_BYTES, max_size=5)))
def test_incremental_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = IncrementalUtf8Decoder()
    text = "".join(decoder.feed(bytes(chunk)) for chunk in chunks) + decoder.finish()
    assert text == codecs.decode(b"".join(map(bytes, chunks)), errors="replace")


def test_decode_stream_buffers_multibyte_character_until_complete():
    chunks = ([value] for value in "a\N{GRINNING FACE}".encode())
    assert list(Codec(BYTE_RANKS).decode_stream(chunks)) == [
        "a",
        "",
        "",
        "",
        "\N{GRINNING FACE}",
        "",
    ]


def test_round_trips_edge_case_long_and_duplicate_rows(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "<|endoftext|>",
        generate_prose(2, 60_000),
        "z" * 200_000,
    ]
    docs = with_conflicting_columns(make_texts_df(spark, texts), "ids").withColumn(
        "ids", tokenizer.encode(col("text"))
    )
    rows = collect_sorted_by_id(docs.withColumn("back", tokenizer.decode(col("ids"))))
    assert [row.back for row in rows] == [text or "" for text in texts]
    assert (
        rows[0].ids == []
        and len(rows[len(EDGE_CASE_TEXTS)].ids) > 1
        and docs.limit(0).count() == 0
    )


def test_unknown_ids_decode_to_replacement_characters(spark, tokenizer):
    ids_df = create_small_df(
        spark, [(None,), ([64, None, -3, 10**6, 64],)], "ids array<int>"
    )
    texts = ids_df.select(tokenizer.decode(ids_df.ids)).collect()
    assert texts == [("",), ("a" + "\N{REPLACEMENT CHARACTER}" * 3 + "a",)]


def test_corpus_token_checksums_match_tiktoken(spark, small_dir):
    reference = make_reference_encoding(read_ranks())
    expected = []
    for document in collect_sorted_by_id(read_table(spark, small_dir, "documents")):
        ids = reference.encode_ordinary(document.text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), document.text.encode()
        expected.append(
            (
                document.doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted_by_id(queries.token_checksums(spark, small_dir)) == expected
