import os
import random

import numpy as np
import pytest
import sentencepiece

from dinelake.llm.pieces import PieceCodec, encode_documents
from tests.llm.helpers import by_id, documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [
    "", " ", "   a  b ", "Hello world, the internationalisation of unbelievable things", "tab\there\nline\n\n", "naïve façade ß Ünïcödé", "日本語のテキスト 😀 x",
    "x" * 3000 + " " * 40 + "y", "antidisestablishmentarianism" * 4, "\x00\x01", "é",
]


def codec(**options):
    with open(MODEL, "rb") as file:
        return PieceCodec(file.read(), **options)


def encode(c, texts):
    pieces, ends = c.encode(texts, range(len(texts)))
    return [part.tolist() for part in np.split(pieces, ends)[:-1]]


def test_without_dropout_pieces_equal_the_library():
    assert encode(codec(), TEXTS) == sentencepiece.SentencePieceProcessor(model_file=MODEL).encode(TEXTS)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_dropout_varies_and_decodes_to_the_text(dropout):
    texts = [*TEXTS, "a literal ▁ sign", "the unbelievable thing " * 50]
    first, again, other = (encode(codec(dropout=dropout, seed=s), texts) for s in (1, 1, 2))
    c = codec()
    assert first == again and [c.decode(p).decode() for p in first] == texts and [c.decode(p).decode() for p in other] == texts
    if dropout < 1:
        assert first != other and len(first[-1]) > len(encode(c, texts)[-1])
        words = " ".join(map(str, first[-1])).split(str(first[-1][0]))
        assert len(set(words)) > 2  # repeated words differ within one text


def test_both_ways_of_merging_agree():
    rng = random.Random(1)
    c = codec(dropout=0.2, seed=3)
    chunks = [" " + "".join(rng.choice("etaoinshr") for _ in range(rng.randint(1, 25))) for _ in range(300)]
    keys = np.arange(300, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    assert [p.tolist() for p in c.chunks(chunks, keys)[0].each()] == [c.one_by_one(chunk, key).tolist() for chunk, key in zip(chunks, keys)]


def test_each_place_draws_its_own_skipped_merges():
    c, word, n = codec(dropout=0.1, seed=1), " unbelievable", 3000
    pieces, _ = c.encode([(word * n)[1:]], ["a"])
    found = []
    for piece in pieces.tolist():
        if c.text[piece].startswith(b" "):
            found.append(())
        found[-1] += (piece,)
    assert len(found) == n and len(set(found)) > 50
    keys = np.arange(n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    whole, steps = c.whole.chunks([word], keys[:1])
    skips = set(c.with_skips(np.zeros(n, np.int64), keys, steps).tolist())
    direct = c.chunks([word] * n, keys)[0].each()
    assert all(direct[i].tolist() == whole.flat.tolist() for i in range(n) if i not in skips)
    assert abs(len(skips) / n - (1 - 0.9 ** steps.sizes[0])) < 0.05


def test_documents(spark):
    docs = documents(spark, [None, *TEXTS, "word " * 40_000])
    rows = by_id(encode_documents(docs, MODEL))
    assert len(rows) == len(TEXTS) + 2 and all(r["lossless"] and r["n_pieces"] == len(r["pieces"]) for r in rows.values())
    assert rows[1]["pieces"] == [] and rows[2]["pieces"] == [] and rows[1]["document"]["text"] is None
    assert encode_documents(docs.limit(0), MODEL).count() == 0
