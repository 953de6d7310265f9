"""Near copies by shared shingles, against a comparison of all pairs. All texts are made up."""

import random

from offerchef.llm.shingle_copies import group_by_shingles

SCHEMA = "doc_id long, text string, n long, node string, label string"


def shingles(text, width=5):
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_components_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = [None, "", " \t\n", "One two", "one TWO", "one two three"]
    for length in (8, 40, 200, 3000):
        for _ in range(12):
            words = [word() for _ in range(length)]
            texts.append(" ".join(words))
            for _ in range(rng.choice([0, 1, 6])):  # copies with a few words changed: some stay near, some don't
                changed = list(words)
                for _ in range(rng.randrange(1 + length // 25)):
                    changed[rng.randrange(length)] = word()
                texts.append("\n".join(changed))
    texts += texts[10:14]
    rng.shuffle(texts)
    ids = list(range(100, 100 + len(texts)))
    sets = [shingles(t) for t in texts]
    component = dict(zip(ids, ids))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                one, other = sorted((component[ids[i]], component[ids[j]]))
                component = {k: one if c == other else c for k, c in component.items()}
    rows = [(i, t, 1, "x", "y") for i, t in zip(ids, texts)]
    found = {r["doc_id"]: tuple(r)[1:] for r in group_by_shingles(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: (len(s), component[i], component[i] == i) for i, s in zip(ids, sets)}
    assert len(set(component.values())) < len(ids) - 20


def test_odd_keys_and_no_rows(spark):
    text = "a b c d e f g"
    rows = [(None, text), (5, text), (5, text), (None, "alone"), (None, None)]
    found = sorted((tuple(r) for r in group_by_shingles(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert found == sorted([(None, 3, 5, False), (5, 3, 5, True), (5, 3, 5, True), (None, 1, None, True), (None, 0, None, True)], key=str)
    assert group_by_shingles(spark.createDataFrame([], SCHEMA)).isEmpty()
