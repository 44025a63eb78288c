"""Secrets in every version of a text, scanned once per content and rule version.

Each text is addressed by the SHA-256 of its bytes (a blob). A ledger keeps a
row for every blob and rule version already scanned, with the spans found, and
is extended by each run: only pairs that it lacks are scanned. Findings are
joined back to all rows that hold the blob, such as the paths and versions of a
repository's history. Raising a rule's version has its blobs scanned again.

Scanning happens where the texts are: a task skips what the ledger has and what
it has scanned before, so texts never shuffle. Positions count code points,
ends are exclusive. Null counts as an empty text, repeated rows each get their
findings, and an empty table gives an empty result. Runs that overlap may add the
same ledger rows; such repeats count once.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .key_filter import KeyFilter
from .storage import saved

LEDGER = "blob binary, rule string, spans array<int>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches whose group is shorter than least are dropped.

    hints are lower-case strings of which a text must hold one to match at all.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1
    hints: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_KINDS = ("assign", "access", "hex")
RULES = (
    Rule("assign", 1, r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 12, ("password", "passwd", "secret", "token", "apikey", "api_key")),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 18, ("akia",)),
    Rule("hex", 1, r"[0-9a-f]{16,}"),
    Rule("pem", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1, ("private key",)),
    Rule("jwt", 1, r"eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+", 0, 1, ("eyj",)),
    Rule("url", 2, r"(?<=://)[A-Za-z0-9._-]++:[^\s:/@]++@", 0, 1, ("://",)),
)


def scanner(rules: tuple[Rule, ...]):
    """A function from a text to the flat list of starts and ends for one rule."""
    search = {r.name: re.compile(r.pattern).finditer for r in rules}

    def scan(rule: Rule, text: str, lowered: str) -> list[int]:
        if rule.hints and not any(h in lowered for h in rule.hints):
            return []
        return [x for m in search[rule.name](text) if len(m[rule.group]) >= rule.least for x in m.span()]

    return scan


def blobs(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("blob"),
                       text.alias("text"))


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows for all blobs of the documents and rule versions that the ledger lacks."""
    filters: dict[str, KeyFilter] = {}
    if ledger is not None:
        held = saved(blobs(docs).select("blob").distinct())
        for rule in rules:
            done = ledger.where(F.col("rule") == rule.name)
            filters[rule.name] = KeyFilter(held.join(done, "blob", "left_anti"), "blob")

    def find(batches):
        scan, seen = scanner(rules), set()
        for b in batches:
            column = b.column("blob")
            due = {name: f.test(column) for name, f in filters.items()}
            keys, names, spans = [], [], []
            for k, (blob, text) in enumerate(zip(column.to_pylist(), b.column("text").to_pylist())):
                if blob in seen:
                    continue
                seen.add(blob)
                lowered = text.lower()
                for rule in rules:
                    if rule.name not in due or due[rule.name][k]:
                        keys.append(blob)
                        names.append(rule.name)
                        spans.append(scan(rule, text, lowered))
            yield pa.record_batch([pa.array(keys, pa.binary()), pa.array(names, pa.string()),
                                   pa.array(spans, pa.list_(pa.int32()))], ["blob", "rule", "spans"])

    found = blobs(docs).select("blob", "text").mapInArrow(find, LEDGER).dropDuplicates(["blob", "rule"])
    return found if ledger is None else found.join(ledger, ["blob", "rule"], "left_anti")


def findings(docs: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: counts and a digest of the base kinds' spans, and all spans as ``kind:start:end``."""
    kinds = {r.name: (k, r.kind) for k, r in enumerate(rules)}
    none = hashlib.sha256(b"").hexdigest()

    def summed(batches):
        for b in batches:
            rows = []
            for group in b.column("found").to_pylist():
                spans = sorted((a, kinds[f["rule"]], z) for f in group for a, z in zip(f["spans"][::2], f["spans"][1::2]))
                texts = [(kind, f"{kind}:{a}:{z}") for a, (_, kind), z in spans]
                base = ",".join(t for kind, t in texts if kind in BASE_KINDS)
                rows.append([*(sum(kind == k for kind, _ in texts) for k in BASE_KINDS),
                             hashlib.sha256(base.encode()).hexdigest(), ",".join(t for _, t in texts)])
            columns = list(zip(*rows)) or [()] * 5
            yield pa.record_batch([b.column("blob"), *(pa.array(c, pa.int64()) for c in columns[:3]),
                                   *(pa.array(c, pa.string()) for c in columns[3:])],
                                  ["blob", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    some = ledger.where(F.col("rule").isin(*kinds) & (F.size("spans") > 0)).groupBy("blob").agg(
        F.collect_set(F.struct("rule", "spans")).alias("found"))
    by_blob = some.mapInArrow(summed, "blob binary, n_assign long, n_access long, n_hex long, "
                                      "base_sha256 string, spans string")
    return blobs(docs).select("doc_id", "blob").join(by_blob, "blob", "left").select(
        "doc_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_assign", "n_access", "n_hex")),
        F.coalesce("base_sha256", F.lit(none)).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))


def find_secrets(docs: DataFrame, ledger_path: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The secrets of every document; with a path, the ledger there is read and extended first."""
    if ledger_path is None:
        return findings(docs, saved(scan_unseen(docs, None, rules)), rules)
    spark = docs.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger_path)
    scan_unseen(docs, spark.read.parquet(ledger_path), rules).write.mode("append").parquet(ledger_path)
    return findings(docs, spark.read.parquet(ledger_path), rules)
