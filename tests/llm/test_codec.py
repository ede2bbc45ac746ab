import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from iophase.llm.sentencepiece_codec import (
    Codec, with_decoded_text, with_round_trip, with_token_ids,
)

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pair():
    with open(MODEL, "rb") as f:
        return Codec(f.read()), SentencePieceProcessor(model_file=MODEL)


def made_up_texts(library):
    rng = random.Random(3)
    letters = "ab thein er1=-_ ▁é\n日x😀"
    pieces = [library.id_to_piece(rng.randrange(300, library.vocab_size())) for _ in range(3000)]
    return (["", " ", "  a", "<s> <0x0A>", "\0", "=-" * 300, "a" * 999]
            + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(2000)]
            + ["".join(pieces[i: i + 6]) for i in range(0, 3000, 6)])


def test_ids_equal_the_library(pair):
    codec, library = pair
    texts = made_up_texts(library)
    ids, counts = codec.encode(texts)
    at = 0
    for text, n, want in zip(texts, counts.tolist(), library.encode(texts), strict=True):
        assert ids[at: at + n].tolist() == want, text
        at += n


def test_long_text_without_blanks(pair):
    codec, library = pair
    rng = random.Random(6)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789+/", k=72_000)),
             "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(20_000)), "the" * 20_000]
    for text in texts:
        assert codec.encode([text])[0].tolist() == library.encode(text)


def test_any_ids_decode_like_the_library(pair):
    codec, library = pair
    rng = random.Random(4)
    for _ in range(3000):
        ids = [rng.choice([rng.randrange(300), rng.randrange(32000)]) for _ in range(rng.randrange(8))]
        assert codec.decode(ids) == library.decode(ids), ids


def test_round_trip_of_odd_rows(odd_docs, no_docs):
    def there_and_back(docs):
        ids = with_token_ids(docs, MODEL).withColumnRenamed("text", "before")
        return with_decoded_text(ids, MODEL)

    both = {(r["doc_id"], r["text"]): (r["ids"], r["decoded"])
            for r in with_round_trip(odd_docs, MODEL).collect()}
    assert both == {(r["doc_id"], r["before"]): (r["ids"], r["text"])
                    for r in there_and_back(odd_docs).collect()}
    rows = there_and_back(odd_docs).collect()
    assert len(rows) == 13
    assert all(r["text"] == (r["before"] or "") for r in rows)
    assert there_and_back(no_docs).count() == 0
