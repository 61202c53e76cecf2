"""Test the backtracking encoder and the decoder against the sentencepiece library."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shardfit.llm.piece_codec import (
    Decoder,
    Encoder,
    decode_documents,
    encode_documents,
)
from shardfit.llm.piece_model import read_piece_model
from shardfit.llm.queries import (
    PIECE_MODEL_FILE,
    load_piece_model,
    resolve_tokenizer_path,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_row_counts, prose, table

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "\n",
    "\r",
    "a",
    "the",
    "in",
    "=",
    "-",
    ".",
    "<s>",
    "<0x41>",
    "\0",
    "💥",
]
FRAGMENT_LISTS = st.lists(st.sampled_from(TEXT_FRAGMENTS))
TOKEN_IDS = (
    st.integers(0, 31_999)
    | st.integers(0, 262)
    | st.sampled_from([0, 1, 35, 259, 28_705])
)


@pytest.fixture(
    scope="module",
    params=[(1, 0), (0, 0), (1, 1), (0, 1)],
    ids="prefix{0[0]}-squeeze{0[1]}".format,
)
def codecs(request, tmp_path_factory):
    """Return the reference processor, encoder and decoder for each combination of the two whitespace flags."""
    path = tmp_path_factory.mktemp("pieces") / "variant.model"
    model_bytes = Path(resolve_tokenizer_path(PIECE_MODEL_FILE)).read_bytes()
    path.write_bytes(
        model_bytes.replace(
            b"identity\x12\x00\x18\x01 \x00",
            b"identity\x12\x00\x18%c %c" % request.param,
        )
    )
    model = read_piece_model(str(path))
    assert (model.adds_prefix, model.squeezes_spaces) == request.param
    return SentencePieceProcessor(model_file=str(path)), Encoder(model), Decoder(model)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | FRAGMENT_LISTS.map("".join), max_size=4))
def test_encode_matches_sentencepiece(codecs, texts):
    reference, encoder, _ = codecs
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        reference.encode(text) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(TOKEN_IDS), max_size=4))
def test_decode_matches_sentencepiece_for_arbitrary_ids(codecs, id_lists):
    reference, _, decoder = codecs
    decoded = decoder.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [reference.decode(ids) or "" for ids in id_lists]


def test_encodes_repeated_and_randomly_concatenated_pieces(codecs):
    reference, encoder, _ = codecs
    rng = random.Random(0)
    pieces = load_piece_model().pieces[259:]
    texts = [
        unit * n
        for unit in (" ", "=", "-", ".", "a", "ab", "*/", "the")
        for n in (*range(70), 5001)
    ]
    texts += [
        "".join(rng.choices(pieces, k=6)).replace("▁", rng.choice(["", " "]))
        for _ in range(3000)
    ]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == reference.encode(
        texts
    )


def test_document_round_trip_matches_sentencepiece(spark):
    reference = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL_FILE)
    )
    model = load_piece_model()
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(random.Random(1), 200_000)]),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
    ]
    expected = Counter(
        (i, tuple(ids := reference.encode(text or "")), reference.decode(ids) or "")
        for i, text in rows
    )
    encoded_df = encode_documents(table(spark, rows), model, round_trip=True)
    assert (
        Counter((i, tuple(ids), text) for i, ids, text in encoded_df.collect())
        == expected
    )
    assert collect_row_counts(decode_documents(encoded_df, model)) == Counter(
        row[::2] for row in expected.elements()
    )
    assert (
        decode_documents(
            spark.sql("SELECT 1 AS doc_id, NULL::array<int> AS ids"), model
        )
        .first()
        .text
        == ""
    )
    assert encode_documents(table(spark, []), model).count() == 0


def test_rejects_non_bpe_models(tmp_path):
    (tmp_path / "unigram.model").write_bytes(b"\x12\x02\x18\x01")
    with pytest.raises(ValueError, match="other than BPE"):
        read_piece_model(str(tmp_path / "unigram.model"))
