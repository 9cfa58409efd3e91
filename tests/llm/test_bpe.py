import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from authlens.llm import bpe

from .rows import ODD_TEXTS, documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def _fed(path, text, cuts, block):
    encoder, out, at = bpe.Encoder(bpe.words(path), block), b"", 0
    for cut in cuts:
        out, at = out + encoder.feed(text[at:cut]), cut
    return np.frombuffer(out + encoder.feed(text[at:], True), "<u4").tolist()


def test_any_split_of_a_text_gives_the_librarys_ids(path, library):
    rng = random.Random(3)
    letters = " \n\t'sretlmd.,!-=ab1é日\x85\xa0\x1c THE<|endoftext|>ª²"
    for _ in range(400):
        text = "".join(rng.choices(letters, k=rng.randint(0, 80)))
        cuts = sorted(rng.choices(range(len(text) + 1), k=3))
        assert _fed(path, text, cuts, 16) == library(text), repr(text)


@pytest.mark.parametrize("unit", ["a", " ", "=", "é", "'s", "ab1", "\n", "thering", "!'"])
def test_long_texts_without_breaks_are_encoded_in_bounded_parts(path, library, unit):
    text = unit * 9000 + "end"
    assert _fed(path, text, range(700, len(text), 700), 500) == library(text)


def test_held_back_text_stays_bounded(path):
    encoder = bpe.Encoder(bpe.words(path), 512)
    for _ in range(50):
        encoder.feed("ther" * 1000)
        assert len(encoder.open) + len(encoder.held) <= 3 * encoder.block


def test_decoder_keeps_unfinished_characters(path):
    vocab = bpe.vocabulary(path)
    ids = b"".join(bpe.token_stream("日本 👩 a", bpe.words(path)))
    decoder = bpe.Decoder(vocab)
    parts = [decoder.feed(ids[i : i + 4]) for i in range(0, len(ids), 4)]
    assert "".join(parts) + decoder.feed(b"", True) == "日本 👩 a"
    assert not any("�" in p for p in parts)


def test_documents_round_trip(spark, path, library):
    rows = bpe.encode_documents(documents(spark, ODD_TEXTS), path).orderBy("doc_id").collect()
    for row, text in zip(rows, ODD_TEXTS, strict=True):
        ids = np.array(library(text or ""), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert bpe.encode_documents(documents(spark, []), path).count() == 0
