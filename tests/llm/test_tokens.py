"""Packing, token counts and pieces against the tokenizer libraries themselves."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from barrelcast.llm.packing import best_fit_decreasing, pack
from barrelcast.llm.pieces import PieceModel, decode_pieces, encode_pieces
from barrelcast.llm.token_counts import count_tokens

ODD = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a\nb", "a\n\nb \n c\r\n", "It's we'll DON'T", "x<|endoftext|> y <|startoftext|>",
    "Größe élan İı ſ 中文 😀 é   \x1c", "1 23 4,5.6", "▁x ▁▁", "word." * 40, "z" * 3000, "the cat sat, on the mat. " * 300,
]


@pytest.fixture(scope="module")
def texts():
    """The odd ones, and made-up mixtures of characters that tokenizers treat specially."""
    rng = random.Random(2)
    characters = [*"abcXYZ  \n\t.,'!?-_019éÉß²中😀`<|>▁", "'s", " the", " word", "<|endoftext|>", "\r\n"]
    return ODD + ["".join(rng.choices(characters, k=rng.randrange(30))) for _ in range(500)]


def test_packing_holds_every_id_once(documents, texts, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces = pack(documents(enumerate(texts)), path, size=64).collect()
    for doc_id, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 64


def test_packing_of_an_empty_table(documents, tokenizers):
    assert pack(documents([]), os.path.join(tokenizers, "byte_bpe_50k.json")).count() == 0


def test_best_fit_takes_the_tightest_window():
    assert best_fit_decreasing([7, 6, 3, 4], 10) == [(0, 0), (1, 0), (0, 7), (1, 6)]
    rng = random.Random(1)
    lengths = [rng.randrange(1, 101) for _ in range(2000)]
    rooms, expected = [], []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        room = min(fitting, default=100)
        if fitting:
            rooms.remove(room)
        rooms.append(room - length)
        expected.append((length, 100 - room))
    found = best_fit_decreasing(lengths, 100)
    assert sorted((n, offset) for n, (_, offset) in zip(lengths, found, strict=True)) == sorted(expected)


def test_token_counts_equal_the_library(documents, texts, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in count_tokens(documents(enumerate(texts)), path, limit=50).collect():
        text = texts[row.doc_id] or ""
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids), text
        assert row.n_bytes == len(text.encode()) and row.over_limit == (row.n_tokens > 50)
    assert count_tokens(documents([]), path).count() == 0


def test_pieces_equal_the_library_and_decode(documents, texts, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in decode_pieces(encode_pieces(documents(enumerate(texts)), path), path).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode(text), text
        assert row.decoded == text.replace("▁", " ")
        assert row.round_trip == ("▁" not in text)
    assert encode_pieces(documents([]), path).count() == 0


def test_streamed_pieces_of_one_endless_word(tokenizers):
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as file:
        model = PieceModel(file.read())
    rng = random.Random(4)
    for alphabet in ("abcde", "the", "a", "ing中"):
        text = "▁" + "".join(rng.choices(alphabet, k=700))
        assert list(model.stream(text)) == model.merged(text)
