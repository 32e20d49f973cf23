"""Counts and digests that the jobs derive from the operators' results, against plain Python over small tables."""

import hashlib
import re
from collections import Counter

import pytest
import xxhash

from strata.llm import queries

PASSAGE = "".join(chr(97 + i * i % 23) + " " * (i % 5 == 0) for i in range(500))
# Made-up texts; the addresses and numbers belong to nobody.
TEXTS = [None, "", "one", "One two", "mail a.b@example.org, or x@example.com from 10.0.0.7", "ünï 🙂 +1 (555) 010-9999 " + PASSAGE,
         PASSAGE + " end", "the quick brown fox jumps", "THE quick brown fox jumps", "4111 1111 1111 1111 é"]


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    return folder


def test_personal_data_columns(spark, tables):
    rows = {r.doc_id: r for r in queries.document_personal_data(spark, tables).collect()}
    wanted = {i: "" for i in range(len(TEXTS))}
    for i, kind, value in ((4, "email", "a.b@example.org"), (4, "email", "x@example.com"), (4, "ip", "10.0.0.7"),
                           (5, "phone", "+1 (555) 010-9999"), (9, "card", "4111 1111 1111 1111")):
        start = TEXTS[i].index(value)
        wanted[i] += "," * bool(wanted[i]) + f"{kind}:{start}:{start + len(value)}"
    assert {i: r.base_sha256 for i, r in rows.items()} == {i: sha256(w.encode()) for i, w in wanted.items()}
    assert (rows[4].n_email, rows[4].n_ip, rows[4].n_card, rows[4].n_phone) == (2, 1, 0, 0)
    assert rows[5].n_phone == rows[9].n_card == 1


def test_fingerprint_columns(spark, tables):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = {r.doc_id: r for r in queries.document_near_duplicates(spark, tables).collect()}
    assert {i: r.fingerprint for i, r in rows.items()} == {i: f"{fingerprint(t):016x}" for i, t in enumerate(TEXTS)}
    assert rows[1].component_id == 0 and rows[8].component_id == 7 and rows[2].component_id == 2


def test_repeat_columns(spark, tables):
    data = [(t or "").encode() for t in TEXTS]
    windows = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    for row in queries.document_repeats(spark, tables).collect():
        text = data[row.doc_id]
        gone = {j for i in range(len(text) - 399) if windows[text[i:i + 400]] > 1 for j in range(i, i + 400)}
        runs = sum(j - 1 not in gone for j in gone)
        kept = bytes(b for j, b in enumerate(text) if j not in gone)
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) == (len(text), len(gone), runs, sha256(kept))
        assert bool(gone) == (row.doc_id in (5, 6))
