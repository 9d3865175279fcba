"""Fingerprints and their groups against a plain reading of the definitions, on small made-up texts."""

import random
import re

import numpy as np
import pytest
import xxhash

from uptake.llm import fingerprints as fp

SCHEMA = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text, size):
    lower = re.sub("[A-Z]", lambda m: chr(ord(m[0]) + 32), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, values):
    """Smallest id reachable over links of at most three bits, by trying all pairs."""
    label = dict(enumerate(range(len(values))))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= 3 and label[i] != label[j]:
                old, new = label[i], label[j]
                label = {k: new if v == old else v for k, v in label.items()}
    known = {}
    for k, v in label.items():
        if ids[k] is not None:
            known[v] = min(known.get(v, ids[k]), ids[k])
    return [known.get(label[k]) for k in range(len(ids))]


def made_up_rows():
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdeÉéßO", k=pick.randint(1, 6))) for _ in range(300)]
    rows = []
    for i in range(25):
        own = pick.choices(words, k=pick.choice([1, 2, 3, 40, 400]))
        for _ in range(4):
            edited = [*own]
            edited[pick.randrange(len(own))] = pick.choice(words)
            rows.append((len(rows), pick.choice([" ", "\n\t "]).join(edited), "x"))
    rows += [(900, None, "x"), (901, "", "x"), (902, " \n", "x"), (3, rows[3][1], "x"), (None, rows[8][1], "x"), (None, "alone here", "x")]
    return rows + [(950, " ".join(pick.choices(words, k=70_000)), "x")]


def test_every_word_has_one_codeword_within_three_bits():
    words = np.random.default_rng(1).integers(0, 1 << 23, 5000)
    index = fp.codeword_index(words)
    codewords = fp._CHECKS[index] | index << 11
    assert max(int(x).bit_count() for x in words ^ codewords) <= 3
    assert (fp.codeword_index(codewords) == index).all()


def test_close_fingerprints_share_a_key():
    pick = random.Random(2)
    for _ in range(2000):
        a = pick.getrandbits(64)
        b = a
        for bit in pick.sample(range(64), pick.randint(0, 3)):
            b ^= 1 << bit
        keys = fp.fingerprint_keys(np.array([a, b], dtype=np.uint64).view(np.int64))
        assert (set(keys[0]) & set(keys[1])) - {-1}


@pytest.mark.parametrize("crowded", [500, 1])
def test_groups_equal_brute_force(spark, crowded):
    rows = made_up_rows()
    out = fp.group_by_fingerprint(spark.createDataFrame(rows, SCHEMA), shingle_words=3, crowded=crowded)
    digits = out.select("doc_id", fp.hex_digits(out["fingerprint"]).alias("digits"), "component_id").collect()
    values = [plain_fingerprint(text, 3) for _, text, _ in rows]
    expected = zip([r[0] for r in rows], values, components([r[0] for r in rows], values), strict=True)
    key = str
    assert sorted(map(tuple, digits), key=key) == sorted(((i, f"{v:016x}", c) for i, v, c in expected), key=key)


def test_dense_fingerprints_fall_into_their_groups(spark):
    pick = random.Random(8)
    values = []
    for _ in range(3):  # many fingerprints within a few bits of each other
        centre = pick.getrandbits(64)
        values += [centre ^ sum(1 << b for b in pick.sample(range(14), pick.randint(0, 4))) for _ in range(60)]
    values = sorted(set(values))
    df = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint long")
    links = {(r["a"] % (1 << 64), r["b"] % (1 << 64)) for r in fp.fingerprint_links(df, crowded=3).collect()}
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    label = {v: v for v in values}
    for a, b in links:
        old, new = label[a], label[b]
        label = {k: new if v == old else v for k, v in label.items()}
    expected = components(list(range(len(values))), values)
    assert len(set(label.values())) == len(set(expected))


def test_empty_table_has_no_groups(spark):
    assert fp.group_by_fingerprint(spark.createDataFrame([], SCHEMA)).count() == 0
