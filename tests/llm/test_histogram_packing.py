"""Packing without padding: every token has one place, and sequences are full."""

import os
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelrank.llm.histogram_packing import END_ID, Places, pack_without_padding, plan
from reelrank.llm.packing import TOKENIZER_FILE
from tests.llm.rows import ODD, ODD_IDS, documents, words

WORD_MODEL = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def check_sequences(placed, size):
    """``placed`` maps each sequence to (offset, length) pairs."""
    for pieces in placed.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end and length > 0
            end += length
        assert end <= size and end & (end - 1) == 0


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 31), st.integers(0, 40), max_size=12))
def test_any_histogram_fills_its_sequences(histogram):
    made = plan(histogram, 32)
    places, placed = Places(made), defaultdict(list)
    for length, count in histogram.items():
        for rank in range(count):
            end = 0
            for start, taken, sequence, offset in places.find(length, rank):
                assert start == end
                end += taken
                placed[sequence].append((offset, taken))
            assert end == length
    check_sequences(placed, 32)
    total = sum(n * c for n, c in histogram.items())
    assert len(placed) == total // 32 + (total % 32).bit_count()


def test_documents_are_whole_again_and_nothing_is_padded(spark):
    texts = [*ODD, *(words(50 + i, i) for i in range(40)), "again", "again"]
    ids = [*ODD_IDS, *range(100, 140), 200, 200]  # the last row occurs twice
    rows = pack_without_padding(documents(spark, texts, ids), WORD_MODEL, size=256).collect()
    model, pieces, placed = Tokenizer.from_file(WORD_MODEL), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist(), r["doc_tokens"]))
        placed[r["sequence_id"]].append((r["offset"], r["length"]))
    check_sequences(placed, 256)
    for key, text in zip(ids[:-2], texts):
        expected = [*model.encode(text or "", add_special_tokens=False).ids, END_ID]
        assert [t for _, part, _ in sorted(pieces[key]) for t in part] == expected
        assert {total for *_, total in pieces[key]} == {len(expected)}
    assert sum(len(part) for _, part, _ in pieces[200]) == 4
    assert pack_without_padding(documents(spark, []).limit(0), WORD_MODEL).count() == 0
