"""Scans against a plain Python search.  All credentials here are made up for the tests."""

import random
import re

from cartvec.llm import secret_ledger
from cartvec.llm.secret_ledger import RULES, Rule, read_ledger, scan_versions

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def by_hand(text):
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def invented_texts():
    rng = random.Random(5)
    parts = ["password", "API_key", "apikey", "Token", "secret", ": ", "=", "'", '"', " ", "abc", "hunter2hunter2", "AKIA", "AKIA" + "Q7" * 8, "0a" * 12, "f" * 23, "é😀", "\n", "."]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 40))) for _ in range(300)]
    return texts + ["", None, "😀 token=" + "x" * 50_000, "0123456789abcdef" * 2 + " " + "password = letmein99 " * 2_000]


def test_spans_equal_a_plain_search(spark, scratch):
    texts = invented_texts()
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts + texts)] + [(None, "secret=abcdef", "clash", 1), (0, texts[0], "clash", 1)]
    versions = spark.createDataFrame(rows, "doc_id long, text string, blob string, spans int")
    got = scan_versions(versions, f"{scratch}/ledger", path="doc_id").collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, [tuple(s) for s in r.spans]) for r in got) == sorted((i is None, i or 0, by_hand(t or "")) for i, t, *_ in rows)


def test_later_scans_read_only_unseen_texts_and_changed_rules(spark, scratch, monkeypatch):
    scanned = []
    scan = secret_ledger._scan
    monkeypatch.setattr(secret_ledger, "_scan", lambda texts, rules: scanned.append(sorted((r.text, r.todo) for r in texts.collect())) or scan(texts, rules))
    ledger, names = f"{scratch}/ledger", [r.name for r in RULES]
    first = [("a", "token=abcdef1"), ("b", "token=abcdef1"), ("c", "clean")]
    scan_versions(spark.createDataFrame(first, "path string, text string"), ledger)
    later = spark.createDataFrame(first + [("d", "secret: qwertyu")], "path string, text string")
    scan_versions(later, ledger)
    changed = (Rule("assign", 2, r"(token)=(\w+)", group=2, least=7), *RULES[1:])
    rows = scan_versions(later, ledger, rules=changed).collect()
    assert scanned[0] == [("clean", names), ("token=abcdef1", names)]
    assert scanned[1] == [("secret: qwertyu", names)]
    assert scanned[2] == [(t, ["assign@2"]) for t in ("clean", "secret: qwertyu", "token=abcdef1")]
    assert {r.path: [tuple(s) for s in r.spans] for r in rows} == {"a": [("assign", 0, 13)], "b": [("assign", 0, 13)], "c": [], "d": []}
    assert read_ledger(spark, ledger).count() == 6


def test_an_empty_table_has_no_secrets(spark, scratch):
    assert scan_versions(spark.createDataFrame([], "path string, text string"), f"{scratch}/ledger").count() == 0
