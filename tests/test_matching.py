"""Edit-distance name matching against a brute-force scorer."""

from wherewise.operators.matching import _signs, _tokens, fuzzy_match


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def brute(queries, sites, threshold=90.0):
    out = {}
    for qid, text in queries:
        best = None
        q = (text or "").strip().lower()
        if q:
            for sid, name in sorted(sites):
                c = name.strip().lower()
                if not c:
                    continue
                score = 100.0 * (1 - lev(q, c) / max(len(q), len(c)))
                if score >= threshold and (best is None or score > best[2]):
                    best = (sid, name, score)
        out[qid] = best
    return out


def test_fuzzy_equals_brute_force(spark):
    # Made-up site names and typed queries with typos, case, blanks and accents.
    sites = [(1, "Bandra West"), (2, "Bandra East"), (3, "Colaba"), (4, "Vile Parle"), (5, "Mahim"),
             (6, "Gānoti Lagagi South"), (7, "Ganoti Lagagi South"), (8, "AB"), (9, "Andheri Kurla Road Junction")]
    queries = [(10, "bandra west"), (11, " BANDRA  WEST\t"), (12, "Bandr West"), (13, "colaba"), (14, "xyz"),
               (15, None), (16, ""), (17, "Ganoti Lagagi South"), (18, "ab"), (19, "Andheri Kurla Rd Junction"),
               (20, "Gānoti Lagagi Sout")]
    qdf = spark.createDataFrame(queries, "query_id long, query_text string")
    sdf = spark.createDataFrame(sites, "site_id long, name string")
    got = {r["query_id"]: r for r in fuzzy_match(qdf, sdf).collect()}
    want = brute(queries, sites)
    for qid, best in want.items():
        r = got[qid]
        if best is None:
            assert r["site_id"] is None
        else:
            assert (r["site_id"], r["name"]) == (best[0], best[1])
            assert abs(r["score"] - round(best[2], 2)) < 1e-9


def test_names_with_typos_equal_brute_force(spark):
    # Made-up names that share endings, with one or two typed errors each.
    parts = ["ban", "dra", "kolu", "vashi", "mori", "tela", "gon", "suri"]
    sites = [(i, f"{a}{b} {b}{c} Village".title()) for i, (a, b, c) in enumerate((a, b, c) for a in parts for b in parts for c in parts[:3])]
    queries = [(1000 + i, name[:i % 9 + 1] + "x" * (i % 2) + name[i % 9 + 1 + i % 3:]) for i, name in sites[::5]]
    got = fuzzy_match(spark.createDataFrame(queries, "query_id long, query_text string"),
                      spark.createDataFrame(sites, "site_id long, name string")).collect()
    want = brute(queries, sites)
    assert {r["query_id"]: r["site_id"] for r in got} == {q: best and best[0] for q, best in want.items()}


def test_names_that_share_one_trigram_are_not_compared(spark):
    texts = [spark.createDataFrame([(1, text)], f"{key} long, {name} string")
             for key, name, text in (("query_id", "qt", "bandra west"), ("site_id", "ct", "kandla port"))]
    tokens = [_tokens(t, *t.columns) for t in texts]
    assert tokens[0].join(tokens[1], "token").count() == 1
    freq = tokens[0].select("token").union(tokens[1].select("token")).groupBy("token").count().withColumnRenamed("count", "freq")
    signs = [_signs(t, freq, text, 0.1) for t, text in zip(tokens, texts)]
    assert signs[0].join(signs[1], "sign").count() == 0
