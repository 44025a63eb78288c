"""Spelling variants against a comparison of all pairs."""

import random

from wherewise.llm.spelling import count_words, group_variants, spelling_variants


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def by_pairs(counts):
    forms = {}
    for w, n in counts.items():
        near = [(-m, v) for v, m in counts.items() if one_apart(w, v)]
        best = min(near, default=None)
        forms[w] = (best[1], -best[0], len(near)) if best and -best[0] >= 2 * n else (None, None, len(near))
    out = {}
    for w, n in counts.items():
        root = w
        while forms[root][0]:
            root = forms[root][0]
        out[w] = (forms[w][0], root, n, forms[w][2], forms[w][1])
    return out


def rows(found):
    table = [tuple(r[c] for c in ("word", "form", "root", "n", "n_near", "form_n")) for r in found.collect()]
    assert len({r[0] for r in table}) == len(table)
    return {r[0]: r[1:] for r in table}


def test_all_pairs_of_random_words(spark):
    draw = random.Random(3)
    counts = {"".join(draw.choice("abé") for _ in range(draw.randint(5, 8))): draw.randint(3, 60) for _ in range(700)}
    counts |= {"aaaaa": 5, "aaaaaa": 10, "aaaaaaa": 20, "aaaaaaaa": 40, "aaaaaaaaa": 80, "aaaaaaaaaa": 160}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert rows(group_variants(words)) == by_pairs(counts)
    assert rows(group_variants(words, part=7)) == by_pairs(counts)


def test_words_of_texts(documents):
    docs = documents([(1, "Colour, colour; COLOUR colour-colour colour color"), (2, "color color colr"), (None, "colorcolor Écran écran écran"),
                      (4, None), (5, ""), (6, "1234 + 5"), (6, "l'écran écrans écrans écrans")])
    counts = {r["word"]: r["n"] for r in count_words(docs).collect()}
    assert counts == {"colour": 6, "color": 3, "écran": 3, "écrans": 3}
    assert rows(spelling_variants(docs)) == by_pairs(counts)


def test_long_text_and_no_text(documents):
    long = "abcdefgh " * 60_000 + "abcdefgx " * 3
    assert rows(spelling_variants(documents([(1, long)]))) == {
        "abcdefgh": (None, "abcdefgh", 60_000, 1, None), "abcdefgx": ("abcdefgh", "abcdefgh", 3, 1, 60_000)}
    assert rows(spelling_variants(documents([]))) == {}
    assert rows(spelling_variants(documents([(1, "once upon")]))) == {}
