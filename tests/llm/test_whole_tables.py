"""Results over whole tables, against plain versions in Python."""

import hashlib
import os
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from pitchside.llm import repeated_passages, secret_scan, simhash, url_filter

PATTERNS = {
    "assign": re.compile("((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"),
    "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+")}
LEAST = {"assign": 8, "access": 16, "hex": 32}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_written_secrets_of_all_documents(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    wanted = []
    for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        found = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, kind in enumerate(PATTERNS)
                 for m in PATTERNS[kind].finditer(row.text or "")
                 if len(m.group(2) if kind == "assign" else m.group()) >= LEAST[kind]]
        counts = [sum(order == i for _, order, _ in found) for i in range(3)]
        listed = ",".join(span for *_, span in sorted(found))
        wanted.append((row.doc_id, *counts, hashlib.sha256(listed.encode()).hexdigest()))
    found = secret_scan.find_secrets(spark, folder).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256")
    assert sorted(map(tuple, found.collect())) == sorted(wanted)


def test_many_secrets_in_one_text(spark):
    # Made-up hexadecimal strings.
    text = " ".join(hashlib.md5(str(i).encode()).hexdigest() for i in range(3000))
    found = secret_scan.with_secrets(spark.createDataFrame([(text,)], "text string")).first()
    assert len(found.base_spans) == 3000 <= len(found.secret_spans)


def test_groups_of_near_copies_of_all_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    bits = {}
    for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        words = (row.text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(len(words) - 2, min(len(words), 1)))]
        bits[row.doc_id] = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    group = {k: k for k in bits}
    changed = True
    while changed:
        changed = False
        for a in bits:
            least = min(group[b] for b in bits if (bits[a] ^ bits[b]).bit_count() <= 3)
            changed |= least < group[a]
            group[a] = min(group[a], least)
    found = simhash.find_near_duplicates(spark, folder).select("doc_id", "fingerprint", "component_id")
    assert sorted(map(tuple, found.collect())) == sorted((k, f"{b:016x}", group[k]) for k, b in bits.items())


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_address_rules_of_all_pages(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    wanted = []
    for page in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect():
        host = path = ""
        if page.url and "://" in page.url:
            rest = page.url.split("://", 1)[1]
            host = re.match("[^/?#]*", rest).group()
            path = re.match("[^?#]*", rest[len(host):]).group()
            host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
        fits = [r for r in rules if path.startswith("/" + r.split("/", 1)[1]) and f".{host}".endswith("." + r.split("/")[0])]
        rule = max(fits, key=len, default=None)
        wanted.append((page.page_id, host, path, rule, rules.get(rule)))
    found = url_filter.judge_pages(spark, folder).select(
        "page_id", "host", "path", "rule", F.when(F.col("rule").isNotNull(), F.col("verdict")))
    order = lambda rows: sorted(map(tuple, rows), key=repr)
    assert order(found.collect()) == order(wanted)


def test_texts_that_share_a_key(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    rows = [(1, passage), (1, "short"), (2, passage + " end"), (3, None)]
    found = repeated_passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in found.collect()) == [(1, 1, 0), (1, 40, 40), (2, 41, 40), (3, 0, 0)]
