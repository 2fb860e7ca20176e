import random

from folio.llm.decontamination import ItemAutomaton, find_leaks, normal_words, remove_leaks


def plain_match(items, words, window):
    hit, found = set(), set()
    for name, item in items:
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == item[i:i + size]:
                    hit |= set(range(j, j + size))
                    found.add(name)
    return hit, found


def test_equals_comparing_all_windows():
    rng = random.Random(0)
    for _ in range(300):
        letters = [b"a", b"b", b"c"][:rng.choice([1, 2, 3])]
        items = [(str(i), [rng.choice(letters) for _ in range(rng.randrange(0, 9))]) for i in range(rng.randrange(5))]
        words = [rng.choice([*letters, b"z"]) for _ in range(40)]
        hit, found = ItemAutomaton(items, 4).match(words)
        assert (set(hit.nonzero()[0].tolist()), found) == plain_match(items, words, 4)


def test_words():
    assert normal_words("Don't Stop—ÄB c3!") == ["don".encode(), b"t", "stop—Äb".encode(), b"c3"]


def test_passages_are_cut_and_clean_texts_stay(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    items = spark.createDataFrame([(1, f"{passage} twelve"), (2, None), (None, "x"), (3, "")], "item_id long, text string")
    tail = "and much more text that no test item has, which goes on for a while"
    docs = spark.createDataFrame([(1, f"Before, {passage.upper()}! {tail}", 5), (2, passage, 5), (3, "one two", 5), (4, None, None)],
                                 "doc_id long, text string, n_chars long")
    found = {r["doc_id"]: (r["n_hit"], r["items"]) for r in find_leaks(docs, items).collect()}
    assert found == {1: (11, ["1"]), 2: (11, ["1"]), 3: (0, []), 4: (0, [])}
    kept = {r["doc_id"]: (r["text"], r["n_chars"]) for r in remove_leaks(docs, items).collect()}
    text = f"Before,  ! {tail}"
    assert kept == {1: (text, len(text)), 3: ("one two", 5), 4: (None, None)}


def test_odd_rows(spark, docs, no_docs):
    items = spark.createDataFrame([("a", "word " * 12)], "item_id string, text string")
    got = find_leaks(docs, items).collect()
    assert {r["doc_id"] for r in got if r["n_hit"]} == {7} and {r["n_words"] for r in got if r["doc_id"] == 7} == {50_000}
    assert remove_leaks(docs, items.limit(0)).count() == docs.count()
    assert find_leaks(no_docs, items).count() == 0
