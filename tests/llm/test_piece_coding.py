"""Tests for backtracking against brute-force BPE and for encoding against SentencePiece, using synthetic texts."""

import os
import subprocess
import sys
from functools import cache, reduce
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from radiofleet.llm import piece_coding
from radiofleet.llm.backtracking import BacktrackingTokenizer
from radiofleet.llm.batches import broadcast_with_cloudpickle
from radiofleet.llm.piece_coding import (
    Decoder,
    Encoder,
    decode_documents,
    encode_documents,
)
from radiofleet.llm.piece_model import PieceType, PieceModel, read_piece_model
from radiofleet.llm.queries import PIECE_MODEL_FILE, piece_round_trip
from tests.llm.brute_force import sha256
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, physical_plan

WHITESPACE_TEXTS = [
    f"{start}{' ' * count}{end}"
    for count in range(1, 40)
    for start in ("", "a")
    for end in ("", "the", "\n")
]
EDGE_CASE_TEXTS = [
    "<s> </s><unk><0x41>",
    "a▁b ▁▁ ▁",
    "\ufffd\ufeff\U0010ffff",
    "=" * 333,
    "日本語のテキスト𠮷" * 50,
]
SYMBOLS = ["<turn>", "<turn>▁a", "\n\n", "▁<x", "he▁i"]


def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)


@cache
def codecs():
    """Return the reference SentencePiece processor, the parsed model, and the encoder and decoder under test."""
    model = read_piece_model(model_path())
    return (
        SentencePieceProcessor(model_file=model_path()),
        model,
        Encoder(model, [], []),
        Decoder(model),
    )


def with_symbols(content):
    """Append user-defined pieces to a serialized model, including some with a shared prefix or whitespace markers."""
    for symbol in map(str.encode, SYMBOLS):
        piece = b"\x0a%c%b\x18%c" % (len(symbol), symbol, PieceType.USER_DEFINED)
        content += b"\x0a%c%b" % (len(piece), piece)
    return content


# Patches for the serialized model. Appended protobuf settings override the existing ones.
MODEL_PATCHES = {
    "trimming": lambda content: content + b"\x1a\x02\x20\x01",
    "unprefixed": lambda content: content + b"\x1a\x02\x18\x00",
    "byteless": lambda content: content.replace(b"\0\0\x18\x06", b"\0\0\x18\x03")
    + b"\x12\x03\x98\x02\x00",
    "symbols": with_symbols,
}


def brute_force_bpe(text, scores):
    """Merge the highest-scoring adjacent pair, leftmost on ties, until no pair forms a vocabulary piece."""
    tokens = list(text)
    while merges := [
        (-scores[a + b], position)
        for position, (a, b) in enumerate(pairwise(tokens))
        if a + b in scores
    ]:
        _, position = min(merges)
        tokens[position : position + 2] = [tokens[position] + tokens[position + 1]]
    return tokens


@settings(max_examples=1000, deadline=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=5),
        st.integers(-4, 0),
        min_size=1,
        max_size=30,
    ),
    st.text("aabbc", max_size=40),
)
def test_backtracking_matches_brute_force_bpe_with_ties_and_unreachable_pieces(
    scores, text
):
    assert BacktrackingTokenizer(scores).split(text) == brute_force_bpe(text, scores)


def test_backtracks_from_longest_match_to_any_depth():
    # Each pair outscores the previous one, so merges start from the end and the first letter stays unmerged.
    letters = "".join(map(chr, range(0x4E00, 0x4E00 + 2001)))
    scores = {
        left + right: position
        for position, (left, right) in enumerate(pairwise(letters))
    }
    assert BacktrackingTokenizer(scores).split(letters) == [
        letters[0],
        *(letters[i : i + 2] for i in range(1, 2001, 2)),
    ]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text() | st.text(" ▁\nthein=-é😀"), min_size=1, max_size=4))
def test_encode_matches_sentencepiece(texts):
    reference, _, encoder, _ = codecs()
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        reference.encode(text) for text in texts
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 3) | st.integers(120, 262) | st.integers(0, 31_999)),
        min_size=1,
        max_size=4,
    )
)
def test_decode_matches_sentencepiece(id_lists):
    reference, _, _, decoder = codecs()
    assert decoder.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == [
        reference.decode(ids) for ids in id_lists
    ]


@pytest.mark.parametrize(
    "edits", [*MODEL_PATCHES, "trimming symbols", " ".join(MODEL_PATCHES)]
)
def test_custom_model_settings_match_sentencepiece(edits, tmp_path):
    content = reduce(
        lambda patched, name: MODEL_PATCHES[name](patched),
        edits.split(),
        Path(model_path()).read_bytes(),
    )
    (tmp_path / "model").write_bytes(content)
    reference = SentencePieceProcessor(model_proto=content)
    model = read_piece_model(str(tmp_path / "model"))

    rng = Random(0)
    fragments = [*SYMBOLS, *"    ▁▁a\n\t𠮷\U0010ffff", "the", "in", "<tu", "<s>"]
    texts = (
        ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
        + WHITESPACE_TEXTS
        + EDGE_CASE_TEXTS
    )
    id_lists = reference.encode(texts)
    assert (
        Encoder(model, [], []).encode(pa.array(texts)).to_pylist()
        == id_lists
        != codecs()[0].encode(texts)
    )

    pieces = [
        "<unk>",
        "<s>",
        "</s>",
        model.pieces[-1],
        "▁",
        "▁",
        "▁▁",
        "▁the",
        "a",
        "<0x20>",
        "<0xE2>",
    ]
    ids = list(map(model.pieces.index, pieces))
    id_lists += [rng.choices(ids, k=rng.randrange(6)) for _ in range(5000)]
    assert Decoder(model).decode(
        pa.array(id_lists, pa.list_(pa.int32()))
    ).to_pylist() == list(map(reference.decode, id_lists))


def test_utf8_bytes_are_not_combined_across_rows_or_eos_tokens():
    reference, model, _, decoder = codecs()
    first, second, third = (
        model.pieces.index(f"<0x{byte:02X}>") for byte in "€".encode()
    )
    id_lists = [
        [first, second, third],
        [first, second],
        [third],
        [first, model.end_id, second, third],
    ]
    assert decoder.decode(
        pa.array(id_lists, pa.list_(pa.int32()))
    ).to_pylist() == reference.decode(id_lists)


def test_encode_matches_sentencepiece_for_every_vocabulary_piece():
    reference, model, encoder, _ = codecs()
    texts = [f"{piece}\n{piece}{piece}" for piece in model.pieces]
    assert encoder.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


def test_word_cache_eviction_does_not_change_ids(monkeypatch):
    reference, model, _, _ = codecs()
    monkeypatch.setattr(piece_coding, "_REMEMBERED_WORDS", 5)
    assert Encoder(model, [], []).encode(
        pa.array([generate_text(0, 500)])
    ).to_pylist() == reference.encode([generate_text(0, 500)])


def test_piece_can_span_word_boundaries():
    pieces = ["a", "b", "▁", "a▁", "a▁b"]
    model = PieceModel(
        pieces, [0, 0, 0, -1, -2], [PieceType.NORMAL] * len(pieces), dummy_prefix=False
    )
    assert Encoder(model, [], []).encode(pa.array(["a b b"])).to_pylist() == [[4, 2, 1]]


def test_encodes_and_decodes_edge_case_rows_without_shuffle(spark):
    reference, model, _, _ = codecs()
    rows = [
        *enumerate([*edge_case_texts(), *WHITESPACE_TEXTS, *EDGE_CASE_TEXTS]),
        (None, "no id"),
        (3, "x"),
    ]
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, rows)),
        model,
        add_begin=True,
        add_end=True,
    )
    expected_ids = [
        (doc_id, reference.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in rows
    ]
    decoded_df = decode_documents(with_conflicting_columns(encoded_df), model)
    assert_same_rows(
        decoded_df,
        [(doc_id, ids, reference.decode(ids)) for doc_id, ids in expected_ids],
    )
    assert "hashpartitioning" not in physical_plan(decoded_df)


def test_broadcast_encoder_works_in_process_without_radiofleet(spark, tmp_path):
    reference, model, _, _ = codecs()
    pickled_encoder = Path(
        broadcast_with_cloudpickle(spark, Encoder(model, [], []))._path
    ).read_bytes()
    worker_script = "import pickle, pyarrow, sys; print(pickle.load(sys.stdin.buffer).encode(pyarrow.array(['é'])).tolist())"
    output = subprocess.check_output(
        [sys.executable, "-E", "-c", worker_script], input=pickled_encoder, cwd=tmp_path
    )
    assert output.decode().strip() == str(reference.encode(["é"]))


def test_handles_empty_input_and_null_id_arrays(spark):
    _, model, _, _ = codecs()
    assert decode_documents(
        encode_documents(documents(spark, []), model), model
    ).isEmpty()
    ids_df = spark.createDataFrame([(1, None), (2, [])], "doc_id long, ids array<long>")
    assert_same_rows(decode_documents(ids_df, model), [(1, None, ""), (2, [], "")])


@pytest.mark.parametrize("wrong", [-1, 32_000, None])
def test_decode_rejects_out_of_range_and_null_ids(wrong):
    with pytest.raises(ValueError, match="between 0 and 31999"):
        codecs()[-1].decode(pa.array([[5, wrong]], pa.list_(pa.int32())))


def test_rejects_corrupt_and_unsupported_models(tmp_path):
    # Two invalid files: one truncated, and one whose appended trainer settings set the model type to unigram.
    content = Path(model_path()).read_bytes()
    for invalid_content, message in (
        (content[:-3], "not a SentencePiece model"),
        (content + b"\x12\x02\x18\x01", "merge"),
    ):
        (tmp_path / "model").write_bytes(invalid_content)
        with pytest.raises(ValueError, match=message):
            read_piece_model(str(tmp_path / "model"))


def test_sample_corpus_digests_match_sentencepiece(spark, sample_dir):
    reference, expected = codecs()[0], []
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        ids = reference.encode(text, add_eos=True)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(" ".join(map(str, ids))),
                sha256(reference.decode(ids)),
            )
        )
    assert_same_rows(piece_round_trip(spark, sample_dir), expected)
