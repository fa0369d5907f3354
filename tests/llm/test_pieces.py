"""Token ids, decoded texts and token counts against the sentencepiece library."""

import random
from hashlib import sha256

import pytest
from evpulse.llm import pieces
from evpulse.llm.pieces import PieceEncoder, count_tokens, default_model, encode_texts


@pytest.fixture(scope="module")
def encoder() -> PieceEncoder:
    with open(default_model(), "rb") as f:
        return PieceEncoder(f.read())


def test_ids_equal_the_library_s_for_random_texts(encoder, monkeypatch):
    monkeypatch.setattr(pieces, "KEPT", 2000)
    pick = random.Random(9)
    some = [p.replace("▁", " ") for p in pick.sample(sorted(encoder.ids), 3000)] + [" ", "  ", " " * 17, "\n", "\t", "\x00", "▁", "<s>", "<0x0A>", "😀", "aaaa", "ß"] * 60
    for _ in range(8000):
        text = "".join(pick.choices(some, k=pick.randint(0, 9)))
        assert encoder.encode(text) == encoder.library.encode(text)
        assert sum(map(len, encoder.library.encode(pieces.cut(text)))) == len(encoder.library.encode(text))


def test_every_document_is_encoded_whole(docs, texts, encoder):
    got = sorted(map(tuple, encode_texts(docs, default_model()).collect()), key=str)
    ids = [encoder.library.encode(t or "") for _, t in texts]
    digest = lambda s: sha256(s.encode()).hexdigest()
    assert got == sorted([(i, x, len(x), digest(",".join(map(str, x))), digest(encoder.library.decode(x))) for (i, _), x in zip(texts, ids)], key=str)


def test_token_counts(docs, texts, encoder):
    got = sorted(map(tuple, count_tokens(docs, default_model(), 100).collect()), key=str)
    counts = [len(encoder.library.encode(t or "")) for _, t in texts]
    assert got == sorted([(i, len((t or "").encode()), n, n > 100) for (i, t), n in zip(texts, counts)], key=str)


def test_no_documents(no_docs):
    assert encode_texts(no_docs, default_model()).count() == count_tokens(no_docs, default_model()).count() == 0
