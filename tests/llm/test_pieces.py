import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from flatlens.frames import create_small_dataframe
from flatlens.llm import pieces, queries
from flatlens.llm.piece_model import load_piece_model
from tests.comparing import assert_same_rows, column
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    read_document_texts,
    write_documents,
)

FRAGMENTS = [
    " ",
    "   ",
    " " * 15,
    "▁",
    "\n",
    "\r",
    ");",
    "the",
    "ing",
    "a",
    "aaa",
    "<s>",
    "<0x41>",
    "7",
    "é",
    "\U000e0001",
]
IDS = st.sampled_from([0, 1, 35, 172, 198, 229, 259, 264]) | st.integers(0, 31999)
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
    "".join
)


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_file):
    return load_piece_model(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, database=None, max_examples=200)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_encoding_matches_sentencepiece(model, library, texts):
    assert pieces.encode_texts(model, pa.array(texts)).to_pylist() == library.encode(
        texts
    )


@settings(deadline=None, database=None, max_examples=200)
@given(lists=st.lists(st.lists(IDS), min_size=1))
def test_decoding_arbitrary_ids_matches_sentencepiece(model, library, lists):
    decoded = pieces.decode_ids(model, pa.array(lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in lists]


@pytest.mark.parametrize("size", [1000, 30_000])
def test_encodes_long_runs_without_word_breaks(model, library, size):
    texts = [
        " " * size + "x",
        "a" * size,
        "".join(random.Random(size).choices("etaoin\n家\U000e0001", k=size)),
    ]
    assert pieces.encode_texts(model, pa.array(texts)).to_pylist() == library.encode(
        texts
    )


def test_query_digests_match_sentencepiece(spark, library, medium_dir, tmp_path):
    texts = EDGE_CASE_TEXTS + FRAGMENTS + read_document_texts(medium_dir)
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids)))
        for doc_id, ids in enumerate(library.encode([text or "" for text in texts]))
    ]
    assert_same_rows(
        queries.piece_round_trip(spark, write_documents(tmp_path, texts)).collect(),
        expected,
    )


def test_token_ids_decode_to_original_text(spark, model):
    rows = pieces.decode(
        pieces.encode(make_corpus(spark, EDGE_CASE_TEXTS), model), model
    ).collect()
    assert [row.decoded for row in rows] == [row.text or "" for row in rows]
    null_ids_df = create_small_dataframe(
        spark, [(None,), ([None, 264],)], "ids array<int>"
    )
    assert column(pieces.decode(null_ids_df, model), "decoded") == ["", "a"]


def test_rejects_out_of_range_ids_and_non_bpe_models(model, model_file, tmp_path):
    with pytest.raises(ValueError, match="between 0 and 31999"):
        pieces.decode_ids(model, pa.array([[32000]]))
    # Synthetic test data: append a trainer spec that declares a unigram model.
    (tmp_path / "other.model").write_bytes(
        model_file.read_bytes() + bytes([0x12, 2, 0x18, 1])
    )
    with pytest.raises(ValueError, match="must be a BPE model"):
        load_piece_model(tmp_path / "other.model")
