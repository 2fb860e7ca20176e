import os
import random

import pytest

from folio.llm.token_counts import RANKS, TokenTree, count_edited, redactions, token_counter

PATH = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


@pytest.mark.parametrize("seed", range(5))
def test_edits_count_as_encoding_again(seed):
    rng, count = random.Random(seed), token_counter(PATH)
    bits = ["word", " ", "  ", "\n", "'s", "12", "é", "...", " the", "\t ", ""]
    make = lambda n: "".join(rng.choice(bits) for _ in range(n))
    text = make(3_000)
    tree = TokenTree(text, count)
    for _ in range(60):
        start = rng.randrange(len(text) + 1)
        stop = min(len(text), start + rng.choice([0, 1, 5, 900]))
        new = make(rng.choice([0, 1, 4, 2_000]))
        text = text[:start] + new + text[stop:]
        tree.replace(start, stop, new)
        assert tree.text == text and tree.total == count(text)


def test_an_edit_encodes_its_surroundings_only():
    tree = TokenTree("some words here " * 10_000, token_counter(PATH))
    before = tree.encoded_chars
    tree.replace(70_000, 70_004, "new")
    assert tree.encoded_chars - before < 2_000


def test_odd_rows(docs, no_docs):
    got = {r["doc_id"]: r for r in count_edited(docs, PATH, redactions).collect()}
    assert [got[i]["n_tokens"] for i in (3, 4)] == [0, 0] and got[7]["n_tokens"] == got[7]["n_tokens_edited"] >= 50_000
    assert count_edited(no_docs, PATH, redactions).count() == 0
