import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm.packing import pack, pack_documents
from tessera.llm.token_store import build_slots, find_slots, read_ids, write_store
from tessera.llm.tokens import encoder


@pytest.fixture(scope="module")
def plain(tokenizer):
    t = Tokenizer.from_file(tokenizer)
    return lambda text: t.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \n\t'sdlre,.#1a²é \x1c\x85日"), st.characters(codec="utf-8"))))
def test_words_encoded_apart_equal_whole_texts(tokenizer, plain, text):
    assert encoder(tokenizer).encode(text).tolist() == plain(text)


def test_slots_are_minimal_and_found_again():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    levels, slots = build_slots(keys)
    assert sorted(slots) == list(range(keys.size))
    assert (find_slots(levels, keys) == slots).all()
    assert build_slots(keys[:0])[1].size == 0


def test_store_returns_every_text_in_key_order(spark, docs, rows, plain, tokenizer, scratch):
    store = write_store(docs, scratch, tokenizer, end_id=0)
    got = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_ids(store, docs.select("doc_id").distinct()).collect()}
    texts = {r[0]: r[1] for r in rows if r[0] is not None}
    assert {k: v for k, (_, v) in got.items()} == {k: plain(t) + [0] for k, t in texts.items()}
    starts = [got[k][0] for k in sorted(got)]
    assert starts == sorted(starts)
    unknown = spark.createDataFrame([(-5,), (10**12,), (None,)], "doc_id long")
    assert read_ids(store, unknown).count() == 0


def test_empty_table_gives_an_empty_store(none, tokenizer, scratch):
    assert read_ids(write_store(none, scratch, tokenizer, end_id=0), none).count() == 0


def test_best_fit_takes_the_tightest_sequence():
    sequence, offset = pack(np.array([6, 5, 4, 3, 2]), 10)
    assert sequence.tolist() == [0, 1, 0, 1, 1] and offset.tolist() == [0, 0, 6, 5, 8]


def test_every_token_lies_in_one_place(docs, rows, plain, tokenizer, scratch):
    pieces = pack_documents(docs, tokenizer, 1, scratch, capacity=128, with_ids=True).collect()
    assert sum(p.length for p in pieces) == sum(len(plain(r[1])) + 1 for r in rows)
    held = {}
    for p in pieces:
        held.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in held.values():
        ends = [0]
        for at, n in sorted(parts):
            assert at == ends[-1]
            ends.append(at + n)
        assert ends[-1] <= 128
    used = sum(p.length for p in pieces)
    assert used / (128 * len(held)) > 0.95
    long = {p.start: p.ids for p in pieces if p.doc_id == 60}
    assert np.frombuffer(b"".join(long[k] for k in sorted(long)), "<u2").tolist() == plain(rows[60][1]) + [1]
