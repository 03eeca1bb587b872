"""Passages of test items in documents, against a search at every place. All texts are made up."""

import random
import re

from barrelcast.llm.passages import find_passages

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(text, items, width=10):
    found, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        for start in range(max(1, len(item) - width + 1)) if item else ():
            passage = item[start : start + width]
            for k in range(len(found) - len(passage) + 1):
                if found[k : k + len(passage)] == passage:
                    hit.update(range(k, k + len(passage)))
                    names.add(str(name))
    return len(found), len(hit), names


def test_matches_equal_a_search_at_every_place(spark, documents):
    rng = random.Random(4)
    frequent = ["a", "the", "of"]

    def text(n):
        return " ".join(rng.choice(frequent) if rng.random() < 0.7 else f"w{rng.randrange(300)}" for _ in range(n))

    items = [(k, text(rng.randrange(11, 200))) for k in range(12)]
    items += [(20, "Ünder the MIT"), (21, "solo"), (22, ""), (23, None), (24, "a a a a a a a a a a a a"), (25, items[3][1]), (None, "of")]
    texts = [None, "", "...", "SOLO, solo!", "x ünder THE-mit x", "x Ünder İ THE-mit x Ünder the MIT", "Ünder the", " ".join(["a"] * 30), items[0][1], text(3000)]
    for _, item in items[:12]:
        found = item.split()
        start = rng.randrange(len(found) - 10)
        texts.append(f"{text(50)} {', '.join(found[start : start + rng.choice([9, 10, 11, 60])])}. {text(50)}")
    rows = [*enumerate(texts), (3, "other"), (None, "solo")]
    frame = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id bigint, text string, doc_id int")
    wanted = sorted((doc_id, *plain(text, [i for i in items if i[0] is not None])) for doc_id, text in rows if doc_id is not None)
    found = find_passages(documents(rows), frame).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, {m.item_id for m in r.matches if m.exact}) for r in found) == wanted


def test_altered_passages_are_near_matches(spark, documents):
    passage = [f"word{k}" for k in range(12)]
    changed, longer = [*passage[:5], "other", *passage[6:]], [*passage[:6], "more", *passage[6:]]
    items = spark.createDataFrame([(1, " ".join(passage))], "item_id bigint, text string")
    rows = [(1, "x " + " ".join(changed)), (2, " ".join(longer)), (3, " ".join(passage[::-1])), (4, " ".join(passage[:4]) + " y" * 9), (5, "word5 " * 20)]
    found = {r.doc_id: r for r in find_passages(documents(rows), items).collect()}
    assert [(found[k].n_hit, found[k].n_near > 0) for k in (1, 2, 3, 4)] == [(0, True), (0, True), (0, False), (0, False)]
    assert found[1].matches[0].start == 1 and not found[1].matches[0].exact


def test_empty_tables(spark, documents):
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    assert find_passages(documents([]), nothing).count() == 0
    assert [(r.n_words, r.matches) for r in find_passages(documents([(1, "a b")]), nothing).collect()] == [(2, [])]
