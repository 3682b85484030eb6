"""Test SentencePiece encoding and WordPiece token counts against their reference libraries."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers.models import WordPiece

from tableguard.llm import queries
from tableguard.llm.corpus import get_piece_model_path
from tableguard.llm.sentencepiece_bpe import (
    WORD_BOUNDARY_MARKER,
    decode,
    encode,
    load_piece_model,
)
from tableguard.llm.token_counts import WordPieceCounter, count_tokens, load_word_pieces
from tests.llm.brute_force import sha256, split_words
from tests.llm.texts import (
    BLANK_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.support import to_multiset, create_df

EDGE_CASE_TEXTS = [
    *BLANK_TEXTS,
    "<s> <unk> <0x41> </s>",
    "▁a ▁ ▁▁b\x00\ufeff\ufffd 😀𐍈 日本語のテキスト\r\n",
    " " * 1500 + "a" + " " * 33,
    "a" * 1501 + " " + "=" * 777,
    "".join(generate_words(1, 300)),
    generate_text(2, 400_000),
]
EDGE_CASE_ROWS = [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3]), (None, "no id")]
property_test_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(get_piece_model_path()))


@pytest.fixture(scope="module")
def model():
    return load_piece_model(get_piece_model_path())


@property_test_settings
@given(texts=st.lists(st.text() | st.text(" ▁\n=-aentsé1😀𐍈", max_size=80), max_size=5))
def test_encode_matches_reference(model, library, texts):
    assert model.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


@property_test_settings
@given(
    sequences=st.lists(
        st.lists(
            st.integers(0, 300)
            | st.integers(0, 31_999)
            | st.sampled_from([0, 1, 35, 28_705])
        )
    )
)
def test_decode_matches_reference(model, library, sequences):
    assert model.decode(pa.array(sequences, pa.list_(pa.int32()))).to_pylist() == [
        *map(library.decode, sequences)
    ]


def test_round_trip_handles_edge_cases(spark, model, library):
    encoded_df = encode(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)), model
    )
    assert to_multiset(encoded_df) == to_multiset(
        (doc_id, library.encode(text or "")) for doc_id, text in EDGE_CASE_ROWS
    )
    assert to_multiset(decode(encoded_df, model)) == to_multiset(
        (doc_id, (text or "").replace("▁", " ")) for doc_id, text in EDGE_CASE_ROWS
    )
    assert decode(encode(create_documents_df(spark, []), model), model).isEmpty()


def test_null_ids_decode_to_empty_string_and_out_of_range_ids_raise(spark, model):
    encoded_df = create_df(
        spark, "doc_id BIGINT, ids ARRAY<INT>", (1, None), (2, [None, 1])
    )
    assert to_multiset(decode(encoded_df, model)) == to_multiset([(1, ""), (2, "")])
    with pytest.raises(ValueError, match="between"):
        model.decode(pa.array([[32_000]], pa.list_(pa.int32())))


def test_sample_digests_match_reference(spark, sample_dir, sample_docs, library):
    encoded_docs = [(doc_id, library.encode(text)) for doc_id, text in sample_docs]
    assert to_multiset(
        queries.sentencepiece_round_trip(spark, sample_dir)
    ) == to_multiset(
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids)))
        for doc_id, ids in encoded_docs
    )


def test_rejects_model_with_unsupported_normalization(tmp_path):
    model_proto = ModelProto.FromString(get_piece_model_path().read_bytes())
    model_proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "changed.model").write_bytes(model_proto.SerializeToString())
    with pytest.raises(ValueError, match="all spaces kept"):
        load_piece_model(tmp_path / "changed.model")


def build_reference_wordpiece_encoder(initial_pieces, continuation_pieces):
    """Return a function that encodes a word to token IDs with the reference WordPiece model.

    The library does not support empty pieces, so words and word-initial pieces are prefixed with the word boundary
    marker.
    """
    prefixed_pieces = (WORD_BOUNDARY_MARKER + piece for piece in initial_pieces)
    pieces = dict.fromkeys(
        ["[UNK]", *prefixed_pieces, *(f"\t{piece}" for piece in continuation_pieces)]
    )
    vocabulary = {piece: token_id for token_id, piece in enumerate(pieces)}
    tokenizer = WordPiece(
        vocabulary, continuing_subword_prefix="\t", max_input_chars_per_word=10**6
    )
    return lambda word: [
        token.id for token in tokenizer.tokenize(WORD_BOUNDARY_MARKER + word)
    ]


@pytest.mark.parametrize("bare_mark", [[], [""]])
@pytest.mark.parametrize("seed", range(20))
def test_automaton_counts_match_greedy_wordpiece_reference(seed, bare_mark):
    rng = random.Random(seed)
    initial_pieces, continuation_pieces, words = (
        ["".join(rng.choices("ab", k=rng.randint(1, max_length))) for _ in range(count)]
        for max_length, count in ((5, 8), (5, 10), (14, 300))
    )
    initial_pieces += bare_mark
    counter = WordPieceCounter(initial_pieces, continuation_pieces)
    reference_encoder = build_reference_wordpiece_encoder(
        initial_pieces, continuation_pieces
    )
    assert [*map(counter.count, words)] == [
        sum(token_id != 0 for token_id in reference_encoder(word)) for word in words
    ]


def test_token_counts_match_reference_for_sample_and_edge_cases(
    spark, sample_dir, sample_docs
):
    pieces = load_word_pieces(get_piece_model_path())
    reference_encoder = build_reference_wordpiece_encoder(*pieces)
    counter = WordPieceCounter(*pieces)

    def build_expected_row(doc_id, text):
        ids = [
            token_id
            for word in split_words(text)
            for token_id in reference_encoder(word)
        ]
        return doc_id, len(split_words(text)), len(ids), ids.count(0)

    assert to_multiset(queries.token_counts(spark, sample_dir)) == to_multiset(
        build_expected_row(*row) for row in sample_docs
    )
    counts_df = count_tokens(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)), counter
    )
    assert to_multiset(counts_df) == to_multiset(
        build_expected_row(*row) for row in EDGE_CASE_ROWS
    )
    assert count_tokens(create_documents_df(spark, []), counter).isEmpty()


def test_word_can_start_with_standalone_boundary_marker(spark):
    counter = WordPieceCounter(*load_word_pieces(get_piece_model_path()))
    # The card number is synthetic test data.
    expected_pieces = [
        ["", *"4111111111111111"],
        ["", "ñ", "u"],
        ["", "ñ", "and", "ú"],
        ["", "ß"],
        ["", *"中文日本" * 50],
    ]
    counts_df = count_tokens(
        create_documents_df(
            spark, [*enumerate(map("".join, expected_pieces)), (-1, "1𐍈 𐍈")]
        ),
        counter,
    )
    assert to_multiset(counts_df) == to_multiset(
        [
            *(
                (doc_id, 1, len(pieces), 0)
                for doc_id, pieces in enumerate(expected_pieces)
            ),
            (-1, 2, 2, 2),
        ]
    )


def test_counter_handles_vocabulary_file_and_very_long_word(tmp_path):
    (tmp_path / "vocab.txt").write_text("a\naaab\n##a\n##aa\n")
    counter = WordPieceCounter(*load_word_pieces(tmp_path / "vocab.txt"))
    assert [counter.count(word) for word in ("aaab", "aaa", "b", "a" * 1_000_001)] == [
        1,
        2,
        0,
        500_001,
    ]
