"""Text tables come back unchanged, and merged features tell where their values come from."""

import random

from wherewise import config as C
from wherewise.plans.queries import merge_text_files
from wherewise.sources.tables import SCHEMAS, read_csv, write_csv


def test_text_returns_unchanged(spark, scratch_dir):
    draw = random.Random(1)
    parts = [" ", ",", '"', "\n", "\r\n", "\\", "a", "é", "#", "\t", "'", '""', "null", "\\N"]

    def text():
        return None if draw.random() < 0.2 else "".join(draw.choice(parts) for _ in range(draw.randint(0, 5)))

    rows = [(i, text(), text(), draw.choice([None, 0.1 + draw.random() / 3, -0.0, 1e300]), text()) for i in range(2000)]
    table = spark.createDataFrame(rows + [(None,) * 5], "id long, `a,b` string, b string, v double, c string").repartition(3)
    write_csv(table, f"{scratch_dir}/text")
    assert sorted(map(repr, read_csv(spark, f"{scratch_dir}/text", table.schema).collect())) == sorted(map(repr, table.collect()))


def test_origins_of_merged_values(spark, scratch_dir):
    names = ["Alpha", "Beta ", "beta", 'Gam"ma', "Delta, E", "Far"]
    sites = [(i, n, "W", 19.0, 72.0, z) for i, (n, z) in enumerate(zip(names, ["Z1", "Z1", "Z1", "Z2", None, "Z1"]))]
    infra = [(i, *[i * 10 + k for k in range(len(C.INFRA_FEATURES))]) for i in range(5)]  # none for the last site
    supply = [(i, *[x for t in C.BUSINESS_TYPES for x in (i, 4.0, float(i), 10.0 * i)]) for i in range(5)]
    rates = [("Alpha", 20_000), ("Beta ", 0), ("Beta", 99), ("Delta, E", None), ("Gone", 5), ('Gam"ma', None), ("Far", 70_000)]
    for name, rows, schema in (
            ("localities", sites, SCHEMAS["localities"]), ("site_rates", rates, SCHEMAS["site_rates"]),
            ("infrastructure", infra, "site_id long, " + ", ".join(f"{c} long" for c in C.INFRA_FEATURES)),
            ("supply", supply, "site_id long, " + ", ".join(
                f"{t}_count long, {t}_rating double, {t}_viability double, {t}_viability_norm double" for t in C.BUSINESS_TYPES))):
        write_csv(spark.createDataFrame(rows, schema), f"{scratch_dir}/{name}.csv")
    found = merge_text_files(spark, scratch_dir, f"{scratch_dir}/out").collect()
    assert len(found) == 5 * 55
    got = {(r["site_id"], r["feature"]): (r["name"], r["value"], r["origin"]) for r in found}
    assert [got[i, "reckoner_rate"] for i in range(5)] == [
        ("Alpha", 20_000.0, "file"), ("Beta ", 20_000.0, "zone"), ("beta", 20_000.0, "zone"), ('Gam"ma', 20_000.0, "global"),
        ("Delta, E", 20_000.0, "global")]
    assert got[1, "est_rent_sqft"][1:] == (100.0, "zone") and got[2, "offices"][1:] == (25.0, "file")
    assert {o for (_, f), (_, _, o) in got.items() if f not in ("reckoner_rate", "est_rent_sqft")} == {"file"}
    assert [r["site_id"] for r in spark.read.parquet(f"{scratch_dir}/out/dropped").collect()] == [5]
    assert spark.read.option("header", True).option("escape", '"').csv(f"{scratch_dir}/out/merged.csv").count() == 5
