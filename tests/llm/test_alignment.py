"""Tokenizer alignment against encoding whole texts and trying all pairs, on small made-up texts."""

import bisect
import collections
import hashlib
import os
import random

import numpy as np
import pytest

from uptake.llm import alignment
from uptake.llm.tokens import tokenizer_file

SCHEMA = "doc_id long, text string, run string, info int"
pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def files():
    return tokenizer_file(), tokenizer_file(name="piece_bpe_32k.model")


def brute_force(rows):
    import sentencepiece
    from tokenizers import Tokenizer

    byte_bpe = Tokenizer.from_file(files()[0])
    byte_bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=files()[1])
    # The printable characters that stand for bytes in a byte-level vocabulary.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}

    def a_bytes(i):
        return bytes(byte_of[c] for c in byte_bpe.id_to_token(i))

    def b_bytes(i):
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    found, counts = [], collections.Counter()
    for doc_id, text, *_ in rows:
        a = byte_bpe.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        whole = (" " + (text or "")).encode()
        if not text or b"".join(map(a_bytes, a)) != whole or b"".join(map(b_bytes, b)) != whole:
            found.append((doc_id, [], []))
            continue
        a_ends, b_ends = np.cumsum([len(a_bytes(i)) for i in a]), np.cumsum([len(b_bytes(i)) for i in b])
        both = sorted({*a_ends.tolist()} & {*b_ends.tolist()})
        groups = [([], []) for _ in both]
        for side, (ids, ends) in enumerate(((a, a_ends), (b, b_ends))):
            for i, end in zip(ids, ends, strict=True):
                groups[bisect.bisect_left(both, end)][side].append(i)
        links = [(x, y) for of_a, of_b in groups for x in of_a for y in of_b]
        counts.update(set(links))
        found.append((doc_id, groups, links))
    best = collections.Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    for doc_id, groups, links in found:
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (
            doc_id,
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(links),
            sum(counts[link] == best[link[0]] for link in links),
            sum(counts[link] for link in links),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        )


def made_up_rows():
    pick = random.Random(6)
    words = ["".join(pick.choices("abdeiklmnorstuvéß漢字🙂", k=pick.randint(1, 9))) for _ in range(200)]
    texts = [pick.choice([" ", " ", "\n"]).join(w + pick.choice(["", "", ".", ",\n", "!!"]) for w in pick.choices(words, k=pick.randint(1, 60))) for _ in range(80)]
    texts += [None, "", " ", "\n", " lead", "trail ", "two  spaces", "tab\there\r\n x", "a\n\nb", "\nfirst", "under▁score x", "x\x00y\x85 z", "ﬁ ² Ａ　y"]
    texts += ["<|endoftext|> <s> a</s>", "12345678901234567890 --- ====== 1,2", "漢" * 500, " ".join(pick.choices(words, k=5_000)), texts[3], texts[3]]
    return [(i if i != 7 else None, text, "x", 1) for i, text in enumerate(texts)] + [(5, texts[5], "x", 1)]


@pytest.mark.parametrize("small", [False, True])
def test_alignment_equals_brute_force(spark, monkeypatch, small):
    if small:  # many runs and a memory that is lost again and again
        monkeypatch.setattr(alignment, "AT_A_TIME", 300)
        monkeypatch.setattr(alignment, "RUN_RECORDS", 500)
        monkeypatch.setattr(alignment, "REMEMBERED", 50)
    rows = made_up_rows()
    out = alignment.align_tokenizers(spark.createDataFrame(rows, SCHEMA).repartition(3), *files(), radixes=5)
    key = str
    assert sorted(map(tuple, out.collect()), key=key) == sorted(brute_force(rows), key=key)


def test_empty_table_has_no_alignment(spark):
    assert alignment.align_tokenizers(spark.createDataFrame([], SCHEMA), *files()).count() == 0
