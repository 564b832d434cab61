import hashlib

import numpy as np
import pytest
import xxhash

from refaudit.llm import exact_dedup, simhash


def lowered(text):
    return (text or "").encode().lower()


def test_exact_duplicates_match_a_dictionary(odd_documents):
    rows = odd_documents.collect()
    groups = {}
    for r in rows:
        groups.setdefault(lowered(r.text), []).append(r.doc_id)
    want = sorted((r.doc_id, max(g := groups[lowered(r.text)]), len(g), r.doc_id == max(g), hashlib.sha256(lowered(r.text)).hexdigest()) for r in rows)
    for share in (0.5, 0.1, 1.0):
        assert sorted(map(tuple, exact_dedup.deduplicate(odd_documents, share).collect())) == want


def test_perfect_hash_is_minimal_and_rejects_others():
    rng = np.random.default_rng(2)
    keys = rng.integers(0, 1 << 63, (5000, 4), dtype=np.uint64)
    levels = exact_dedup.build_levels(keys)
    assert sorted(exact_dedup.slots(keys, levels)) == list(range(5000))
    assert len(exact_dedup.slots(keys[:0], levels)) == 0
    assert exact_dedup.slots(rng.integers(0, 1 << 63, (100, 4), dtype=np.uint64), levels).max() < 5000


def plain_fingerprint(text, size):
    words = lowered(text).split()
    if not words:
        return 0
    runs = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, bits, limit):
    """Smallest id reachable over fingerprints within `limit` bits, by comparing all pairs."""
    label = dict(enumerate(ids))
    changed = True
    while changed:
        changed = False
        for i in label:
            for j in label:
                if (bits[i] ^ bits[j]).bit_count() <= limit and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_near_duplicates_match_all_pairs(odd_documents):
    rows = [(r.doc_id, plain_fingerprint(r.text, 4)) for r in odd_documents.collect()]
    label = components([i for i, _ in rows], [b for _, b in rows], 4)
    want = sorted((i, f"{b:016x}", label[k]) for k, (i, b) in enumerate(rows))
    assert sorted(map(tuple, simhash.near_duplicates(odd_documents).collect())) == want


@pytest.mark.parametrize("block", [4096, 5])
def test_links_connect_every_pair_within_four_bits(spark, monkeypatch, block):
    """Chains of fingerprints, each up to four bits from the last, also when keys are dealt out in small blocks."""
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = np.random.default_rng(8)
    bits = [int(x) for x in rng.integers(0, 1 << 63, 60)]
    for _ in range(60):
        flips = rng.choice(64, rng.integers(1, 6), replace=False)
        bits.append(bits[rng.integers(len(bits))] ^ sum(1 << int(f) for f in flips))
    bits = sorted(set(bits))
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    found = simhash.links(spark.createDataFrame([(b,) for b in signed], "bits long"), 4).collect()
    got = components(signed, bits, 0)
    changed = True
    at = {b: i for i, b in enumerate(signed)}
    while changed:
        changed = False
        for a, b in found:
            low = min(got[at[a]], got[at[b]])
            changed |= got[at[a]] != low or got[at[b]] != low
            got[at[a]] = got[at[b]] = low
    assert got == components(signed, bits, 4)


@pytest.mark.parametrize("block", [150, 20])
def test_links_across_the_blocks_of_one_key(spark, monkeypatch, block):
    """Many fingerprints share their lowest segment; near ones differ in two bits of each other segment."""
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = np.random.default_rng(12)
    bits = [int(x) << 22 | 77 for x in rng.integers(0, 1 << 41, 150)]
    pairs = []
    for b in bits:
        flips = [*rng.choice(21, 2, replace=False) + 22, *rng.choice(20, 2, replace=False) + 43]
        pairs.append((b, b ^ sum(1 << int(f) for f in flips)))
    rows = spark.createDataFrame([(b,) for b in rng.permutation(np.array(pairs).ravel()).tolist()], "bits long")
    # Small batches, so that the key goes on over many of them and is dealt out.
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "10")
    try:
        found = {frozenset(r) for r in simhash.links(rows, 4).collect()}
    finally:
        spark.conf.set(size, before)
    assert found == {frozenset(p) for p in pairs}


def test_golay_keys_cover_one_bit():
    rng = np.random.default_rng(3)
    words = rng.integers(0, 1 << 22, 500)
    near = simhash.near_codewords(words, 22)
    for bit in range(22):
        own = simhash.near_codewords(words ^ (1 << bit), 22)[:, :1]
        assert (near == own).any(1).all()


def test_no_documents(no_documents):
    assert exact_dedup.deduplicate(no_documents).count() == 0
    assert simhash.near_duplicates(no_documents).count() == 0
