"""Piece encoding against the library: ids, places in the original text, and decoded texts."""

import hashlib
import random

import pytest

from clickflow.llm import sentence_pieces
from clickflow.llm.sentence_pieces import PieceEncoder, model_path
from tests.llm.plain_tables import write_tables

# Made up for these tests: spaces of all kinds, marks, ligatures, unknown characters and control bytes.
TEXTS = ["", " ", "  ", " a  b ", "x\n\n y\t z ", "▁", "a▁▁b ▁", "日本語 テキスト, 𝔘𝔫𝔦", "é ﬁ ① ａｂｃ", "m². x²", "\0a\0 b", "<s> </s> <0x41>",
         "_a_b__ {x}", "👩‍👩‍👧 ok", " 　 a​", "foo.bar(baz)->qux;", "\r\n a", "ﷺ ﷺ"]
RNG = random.Random(5)
TEXTS += ["".join(RNG.choice("ab ,.  _▁²é日\n\t①ﬁ́'{(>🙂A9") for _ in range(RNG.randint(1, 40))) for _ in range(500)]
TEXTS += ["long words and more " * 3000]


def with_map(rule, single_spaces):
    """The model file with the character map of one of the library's own rules."""
    from sentencepiece import SentencePieceNormalizer
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    with open(model_path(), "rb") as file:
        model = ModelProto.FromString(file.read())
    rules = ModelProto.FromString(SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
    model.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = single_spaces
    return model.SerializeToString()


@pytest.mark.parametrize("single_spaces", [False, True])
@pytest.mark.parametrize("rule", ["identity", "nmt_nfkc", "nfkc_cf"])
def test_ids_and_places_equal_the_library(rule, single_spaces, monkeypatch):
    from sentencepiece import SentencePieceProcessor

    monkeypatch.setattr(sentence_pieces, "PART_BYTES", 10_000)
    model = with_map(rule, single_spaces)
    encoder, library = PieceEncoder(model), SentencePieceProcessor(model_proto=model)
    for text in TEXTS:
        ids, starts, ends = encoder.encode(text.encode())
        wanted = library.encode(text, out_type="offset_mapping", return_bytes=True)
        assert (ids.tolist(), list(zip(starts.tolist(), ends.tolist()))) == (wanted["ids"], wanted["offsets"]), repr(text[:100])


def test_job_equals_the_library(spark, tmp_path):
    from sentencepiece import SentencePieceProcessor

    rows = [*enumerate(TEXTS), (9000, None), (3, "again"), (3, "again"), (None, "x")]
    found = sentence_pieces.piece_round_trip(spark, write_tables(spark, tmp_path, documents=(rows, "doc_id long, text string")))
    library = SentencePieceProcessor(model_file=model_path())
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    wanted = []
    for doc_id, text in rows:
        ids = library.encode(text or "")
        wanted.append((-1 if doc_id is None else doc_id, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))))
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert sorted((-1 if r.doc_id is None else r.doc_id, *r[1:]) for r in found.collect()) == sorted(wanted)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, ids int")
    assert sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(empty, model_path()), model_path()).count() == 0
