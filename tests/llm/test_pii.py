import hashlib
import random
import re
import time

import pytest

from wherewise.llm import pii

# The patterns as plainly stated; the operator avoids their slow cases.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plainly(text):
    found = []
    for k, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card":
                doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
                if not 12 <= len(digits) <= 19 or sum(d - 9 if d > 9 else d for d in doubled) % 10:
                    continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            found.append((m.start(), k, m.end()))
    return sorted(found)


def test_patterns_equal_plain_expressions():
    rnd = random.Random(2)
    parts = ["a", "b.c", "@", ".", "-", "_", "+", " ", "(", ")", "1", "22", "255", "256", "4111 1111 1111 1111", "é",
             "a@b.c", "1.2.3.4", "+49 30 5550123", "\n", "%"]
    for _ in range(4000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(1, 25)))
        assert pii.pattern_spans(text) == plainly(text), text


@pytest.fixture(scope="module")
def crf():
    return pii.train(pii.LABELLED)


@pytest.mark.parametrize("text,spans", [
    ("please call (415) 555-0199 at once", ["phone:12:26"]), ("née 1970, id 123-45-6789.", ["id:13:24"]),
    ("in 2020 we had 15 of 300 lines", []), ("order 9807915762804491 came", []), ("no digits here", [])])
def test_field_on_unseen_sentences(crf, text, spans):
    found = pii.crf_spans(crf, [text], [pii.pattern_spans(text)])[0]
    assert [pii.joined([s]) for s in found] == spans


def test_batched_viterbi_equals_all_paths(crf):
    from itertools import product
    lines = [["call", "555-0100", "now"], ["id", "123-45-6789"], ["7"], ["(212)", "555-0187", "or", "12"]]
    for words, labels in zip(lines, crf.decode(lines)):
        score, k = crf.scores(words), len(pii.LABELS)
        best = max(product(range(k), repeat=len(words)), key=lambda p: sum(score[t, x] for t, x in enumerate(p))
                   + sum(crf.move[a, b] for a, b in zip(p, p[1:])))
        assert tuple(labels) == best


def test_long_text_of_many_spans(crf):
    text = "call 555-0100 or mail a@b.example and 10.0.0.1, id 123-45-6789\n" * 4000
    began = time.process_time()
    base = pii.pattern_spans(text)
    more = pii.crf_spans(crf, [text], [base])[0]
    assert len(base) == 8000 and more and time.process_time() - began < 20
    assert all(not (a < z and y < b) for a, _, b in more[:50] for y, _, z in base)


def test_rows(documents):
    rows = [(1, "mail é.a@b.example.org"), (2, None), (2, ""), (None, "x" * 200_000 + "@" + "1" * 200_000), (4, "1.2.3.4 " * 3)]
    got = {r.doc_id: r for r in pii.find_personal_data(documents(rows)).collect()}
    assert got[1].spans == "email:6:22" and got[1].n_email == 1
    assert got[2].base_sha256 == hashlib.sha256(b"").hexdigest() and got[2].spans == ""
    assert got[4].n_ip == 3 and pii.find_personal_data(documents([])).count() == 0
