import math
import random

from wherewise.llm import licenses

from .conftest import words_of


def plainly(text):
    words = words_of(text)
    places = sorted((i, label) for label, phrase in licenses.PHRASES.items() for i in range(len(words))
                    if words[i:i + len(phrase.split())] == phrase.split())
    base = {label for _, label in places}
    blocks = [*(text or "").split("\n"), *(p for p in (text or "").split("\n\n") if "\n" in p)]
    share, labels = 0.0, set(base)
    for block in map(set, map(words_of, blocks)):
        for label, notice in licenses.NOTICES:
            wanted = set(words_of(notice))
            if len(wanted & block) >= math.ceil(licenses.CONTAINMENT * len(wanted)):
                labels.add(label)
                share = max(share, len(wanted & block) / len(wanted))
    return (len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None,
            ",".join(sorted(base)), ",".join(sorted(labels)), 1.0 if places else share)


def test_equals_brute_force(documents):
    rnd = random.Random(8)
    notices = [n for _, n in licenses.NOTICES]
    filler = ["The", "license", "mit", "GENERAL", "public", "apache", "under", "été", "x1", "of"]
    rows = []
    for i in range(500):
        words = rnd.choice(notices).split() if i % 2 else []
        for _ in range(rnd.randint(0, 3)):
            if words:
                words.pop(rnd.randrange(len(words)))
        words += [rnd.choice(filler) for _ in range(rnd.randint(0, 12))]
        rnd.shuffle(words) if i % 5 == 0 else None
        rows.append((i, "".join(w + rnd.choice([" ", " ", " ", ", ", "\n", "\n\n"][:4 + 2 * (i % 3 == 0)]) for w in words)))
    rows += [(600, None), (601, ""), (602, "..."), (None, "MIT License"), (3, "mit license mit license"),
             (604, "x " * 50_000 + "apache\nlicense")]
    got = licenses.find_licenses(documents(rows).repartition(3)).collect()
    assert sorted((str(r[0]), str(tuple(r)[1:])) for r in got) == sorted((str(i), str(plainly(t))) for i, t in rows)


def test_empty_table(documents):
    assert licenses.find_licenses(documents([])).count() == 0
