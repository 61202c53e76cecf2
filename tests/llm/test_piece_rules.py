"""Test models with a normalization map, user-defined pieces or no byte fallback against sentencepiece."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from shardfit.llm.piece_codec import Decoder, Encoder, encode_documents
from shardfit.llm.piece_model import (
    BYTE,
    CONTROL,
    UNUSED,
    USER_DEFINED,
    read_piece_model,
)
from shardfit.llm.queries import PIECE_MODEL_FILE, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, table

USER_PIECES = ["<sep>", "<sep>>", "ep>x", "▁<mask>", "ﬁ!", "\n\n"]
TEXT_FRAGMENTS = [*USER_PIECES, *" ▁\n\t\r\x01\xa0\u200b\u3000\u0301¨ﬁ½Ａｶﾞ💥𓀀x>!e"]
TEXT_FRAGMENTS += ["  ", "<mask>", "the", "\u1100\u1161", "ﷺ"]


def encode_proto_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def piece(text: str, piece_type: int) -> bytes:
    return encode_proto_field(
        1, encode_proto_field(1, text.encode()) + b"\x18%c" % piece_type
    )


def variant(rules: list[str]) -> bytes:
    """Return the serialized model with extra protobuf fields appended, which a parser merges into the earlier ones."""
    model_bytes = Path(resolve_tokenizer_path(PIECE_MODEL_FILE)).read_bytes()
    if "unknown" in rules:
        model_bytes = model_bytes.replace(
            b"\0\0\x18%c" % BYTE, b"\0\0\x18%c" % CONTROL
        ) + encode_proto_field(2, b"\x98\x02\x00")
    if "user" in rules:
        model_bytes += b"".join(piece(text, USER_DEFINED) for text in USER_PIECES)
    if "map" in rules:
        model_bytes += SentencePieceNormalizer(
            rule_name="nmt_nfkc_cf"
        ).serialized_model_proto()
    return model_bytes + encode_proto_field(
        3, b"\x18\x01\x20%c\x28\x01" % ("squeeze" in rules)
    )


@pytest.fixture(
    scope="module", params=["user", "unknown", "map", "map user unknown squeeze"]
)
def codecs(request, tmp_path_factory):
    path = tmp_path_factory.mktemp("pieces") / "variant.model"
    path.write_bytes(variant(request.param.split()))
    model = read_piece_model(str(path))
    rule_flags = {
        "map": bool(model.character_map),
        "user": USER_DEFINED in model.types,
        "unknown": BYTE not in model.types,
    }
    assert rule_flags == {rule: rule in request.param for rule in rule_flags}
    return (
        SentencePieceProcessor(model_file=str(path)),
        model,
        Encoder(model),
        Decoder(model),
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=4
    )
)
def test_encode_and_decode_match_sentencepiece(codecs, texts):
    reference, _, encoder, decoder = codecs
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [reference.encode(text) for text in texts]
    assert decoder.decode(encoded).to_pylist() == [
        reference.decode(ids) or "" for ids in encoded.to_pylist()
    ]


@pytest.mark.parametrize("codecs", ["map user unknown squeeze"], indirect=True)
def test_all_normalization_rules_apply_in_spark_tasks(spark, codecs):
    reference, model, *_ = codecs
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(TEXT_FRAGMENTS),
        *(" ".join(list(model.character_map)[offset::8]) for offset in range(8)),
    ]
    encoded_df = encode_documents(table(spark, enumerate(texts)), model)
    assert dict(encoded_df.collect()) == {
        doc_id: reference.encode(text or "") for doc_id, text in enumerate(texts)
    }


def test_rejects_models_with_unused_pieces(tmp_path):
    (tmp_path / "pruned.model").write_bytes(variant([]) + piece("<gone>", UNUSED))
    with pytest.raises(ValueError, match="unused pieces"):
        read_piece_model(str(tmp_path / "pruned.model"))
