import random

import numpy as np
import pytest
import xxhash

from pitchside.llm import minhash, repeated_passages, simhash
from pitchside.llm.components import connected_components


def words(seed, n):
    rnd = random.Random(seed)
    return [f"w{rnd.randrange(5000)}" for _ in range(n)]


def test_fingerprint_follows_its_definition():
    text = "A b\tc  d E\u00c9 a b c"
    found = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(found[i:i + 3]), 42) for i in range(len(found) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) == bits
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0
    assert simhash.fingerprint(b"One two") == xxhash.xxh64_intdigest(b"one two", 42)


def test_long_text_counts_every_shingle():
    text = " ".join(words(1, 3000)).encode()
    found = text.split()
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(found[i:i + 3]), 42)
                       for i in range(len(found) - 2)], dtype=np.uint64)
    bits = sum(1 << b for b in range(64)
               if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))
    assert simhash.fingerprint(text) == bits


@pytest.mark.parametrize("distance", [1, 3])
def test_links_equal_all_pairs(spark, distance):
    rnd = random.Random(distance)
    bits = [rnd.getrandbits(64) for _ in range(60)]
    bits += [b ^ sum(1 << rnd.randrange(64) for _ in range(rnd.randint(1, 5))) for b in bits for _ in range(4)]
    signed = sorted({b - (1 << 64) if b >> 63 else b for b in bits} | {0, -1, 1})
    frame = spark.createDataFrame([(b,) for b in signed], "bits long")
    found = {tuple(r) for r in simhash.near_links(frame, distance).collect()}
    mask = (1 << 64) - 1
    assert found == {(a, b) for i, a in enumerate(signed) for b in signed[i + 1:]
                     if ((a ^ b) & mask).bit_count() <= distance}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1000 + i) for i in range(1, 50)]
    found = dict(map(tuple, connected_components(
        spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(301), 0), **dict.fromkeys(range(1000, 1050), 1000)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = " ".join(words(2, 400))
    rows = [(5, text), (3, text), (9, text.upper()), (1, " ".join(words(3, 400))), (None, text),
            (7, None), (8, "")]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, bits int")
    kept = simhash.drop_near_duplicates(frame)
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 7]
    assert kept.columns == frame.columns


def test_repeated_passages_equal_brute_force(spark):
    shared = words(4, 60)
    texts = [words(i, 120) for i in range(10, 16)]
    texts[0][20:20] = texts[1][50:50] = shared
    texts[2] += shared[:35]
    texts[3] = shared[:34]
    texts[4] = ["same"] * 50
    texts[5] = texts[5] + texts[5]
    rows = [(i, "  ".join(t)) for i, t in enumerate(texts)] + [(20, None), (21, ""), (22, "x")]
    windows = {}
    split = {k: (t or "").split() for k, t in rows}
    for k, t in split.items():
        for i in range(len(t) - 34):
            windows.setdefault(tuple(t[i:i + 35]), []).append((k, i))
    gone = {(k, j) for places in windows.values() if len(places) > 1 for k, i in places
            for j in range(i, i + 35)}
    found = repeated_passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    for row in found.collect():
        t = split[row.doc_id]
        kept = [w for j, w in enumerate(t) if (row.doc_id, j) not in gone]
        assert (row.n_words, row.n_removed, row.kept) == (len(t), len(t) - len(kept), " ".join(kept))


def test_common_and_rare_passages_are_both_found(spark):
    common = words(40, 40)
    rows = [(i, " ".join(words(100 + i // 2, 80) + common * (i % 3 == 0))) for i in range(1200)]
    rows += [(5000 + i, " ".join(words(9000 + i, 80))) for i in range(50)]
    found = repeated_passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    for row in found.collect():
        assert row.n_removed == (0 if row.doc_id >= 5000 else row.n_words)


def test_minhash_likeness():
    base = words(6, 600)
    for changed in (0, 150, 300, 600):
        other = base[:600 - changed] + words(7, changed)
        shingles = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in (base, other)]
        true = len(shingles[0] & shingles[1]) / len(shingles[0] | shingles[1])
        marks = [minhash.fingerprint(" ".join(t)) for t in (base, other)]
        assert abs(minhash.likeness(*marks) - true) < 0.12
    assert minhash.likeness(minhash.fingerprint(None), minhash.fingerprint(" ")) == 1
    assert minhash.likeness(b"", minhash.fingerprint("a")) == 0


def test_every_row_meets_its_successor(spark):
    rows = [(k, f"text {k}" if k % 7 else None) for k in range(0, 300, 3)]
    random.Random(8).shuffle(rows)
    found = minhash.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string"))
    marks = {k: minhash.fingerprint(t) for k, t in rows}
    assert found.count() == len(rows)
    for row in found.collect():
        after = marks[row.doc_id + 3 if row.doc_id + 3 < 300 else 0]
        assert row.near_next == minhash.likeness(marks[row.doc_id], after)
    assert minhash.compare_with_edits(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert minhash.compare_with_edits(spark.createDataFrame([(1, "a b")], "doc_id long, text string")).count() == 1
