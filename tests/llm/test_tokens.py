import os
import random
from collections import Counter

import numpy as np
import pytest

from wherewise.llm import packing, pieces

ODD = ["", None, " ", "  two  spaces ", "line\n\nline", "▁ marks ▁▁x", "<s> </s> <0x41>", "\x00 \t é 漢字 🙂 aaaaaaa",
       "x" * 20_000, "Plain words, and more words. " * 300]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_without_dropout_equal_the_library(model_file):
    from sentencepiece import SentencePieceProcessor
    library, own = SentencePieceProcessor(model_file=model_file), pieces.Pieces.load(model_file)
    encode = own.encoder(1, 0.0)
    for text in ODD:
        if text and "▁" not in text:
            assert np.frombuffer(encode(text), np.int32).tolist() == library.encode(text)


def test_pieces_decode_to_the_text(documents, model_file):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(None, "no id"), (3, "again"), (3, "again")]
    got = pieces.encode_documents(documents(rows), model_file, dropout=0.3).collect()
    assert len(got) == len(rows) and all(r.lossless and r.n_tokens == len(r.token_ids) for r in got)
    model = pieces.Pieces.load(model_file)
    raw = {r.doc_id: b"".join(model.raw[i] for i in r.token_ids)[1:].decode() for r in got}
    assert all(raw[i] == (t or "") for i, t in enumerate(ODD) if i != 3)


def test_a_table_of_tokens_becomes_texts_again(spark, documents, model_file, scratch_dir):
    rows = list(enumerate(ODD)) + [(None, "no id"), (3, "again"), (3, "again")]
    pieces.encode_documents(documents(rows), model_file, dropout=0.3).write.parquet(f"{scratch_dir}/tokens")
    tokens = spark.read.parquet(f"{scratch_dir}/tokens").select("doc_id", "token_ids").unionByName(
        spark.createDataFrame([(99, None)], "doc_id long, token_ids array<int>"))
    got = pieces.decode_documents(tokens, model_file).collect()
    assert sorted((str(r.doc_id), r.text) for r in got) == sorted((str(i), t or "") for i, t in [*rows, (99, None)])
    assert pieces.decode_documents(tokens.limit(0), model_file).collect() == []


def test_seed_varies_and_repeats(model_file):
    model, text = pieces.Pieces.load(model_file), "several common words for a reasonably long sentence " * 5
    first, again, other, none = (model.encoder(s, d)(text) for s, d in ((1, .2), (1, .2), (2, .2), (1, 0)))
    assert first == again != other and len(first) > len(none)


def test_each_place_of_a_word_is_cut_on_its_own(model_file):
    """The cuts of one word are as frequent as with a draw for every candidate."""
    model, rnd, n = pieces.Pieces.load(model_file), random.Random(1), 4000
    ids = np.frombuffer(model.encoder(1, .1)(" ".join(["sentences"] * n)), np.int32).tolist()
    found, expected, word = Counter(), Counter(), ()
    for i in [*ids[1:], None]:
        if i is None or model.raw[i].startswith(b" "):
            found[word], word = found[word] + 1, ()
        word += (i,)

    def plain_gaps():
        while True:
            gap = 0
            while rnd.random() >= .1:
                gap += 1
            yield gap

    for _ in range(n):
        gaps = plain_gaps()
        expected[tuple(model.cut("▁sentences", next(gaps), gaps)[0])] += 1
    assert len(found) > 5
    assert all(abs(found[w] - k) < 5 * (2 * k) ** .5 for w, k in expected.items() if k > 50)
    encode = model.encoder(1, .1)
    assert len({encode("the same sentences in several documents", i) for i in range(20)}) > 5


def test_best_fit_equals_a_plain_search():
    rnd = random.Random(5)
    lengths = [rnd.randint(1, 50) for _ in range(400)]
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else 50) - n)
    rows = packing.best_fit(lengths, 50)
    assert sorted(50 - sum(lengths[p] for p in row) for row in rows) == sorted(rooms)
    assert sorted(p for row in rows for p in row) == list(range(400))


def test_matrices_hold_every_token_once(documents, monkeypatch):
    import tiktoken
    monkeypatch.setattr(packing, "GROUP_TOKENS", 3000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = packing.read_ranks(path)
    encoding = tiktoken.Encoding("t", pat_str=packing.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = list(enumerate(ODD)) + [(20, "w " * k) for k in range(1)] + [(None, "no id")]
    found = {}
    for m in packing.packed_matrices(documents(rows), path, row_tokens=128).collect():
        ids = np.frombuffer(bytes(m.ids), np.uint16)
        positions = np.frombuffer(bytes(m.positions), np.uint32)
        assert len(ids) == len(positions) == m.n_rows * 128 == m.cu_seqlens[-1]
        for a, b, doc, offset in zip(m.cu_seqlens, m.cu_seqlens[1:], m.doc_ids, m.doc_offsets):
            assert positions[a:b].tolist() == list(range(b - a)) and a // 128 == (b - 1) // 128
            if offset >= 0:
                found.setdefault(doc, {})[offset] = ids[a:b].tolist()
    for doc, text in rows:
        tokens = [t for _, part in sorted(found[doc].items()) for t in part]
        assert tokens == [*encoding.encode_ordinary(text or ""), len(ranks)]


def test_empty_tables(documents, model_file):
    assert pieces.encode_documents(documents([]), model_file).count() == 0
    assert packing.packed_matrices(documents([]), os.path.join(os.environ["TOKENIZER_DIR"],
                                                               "byte_bpe_50k.tiktoken")).count() == 0
