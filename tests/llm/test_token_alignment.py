"""Token alignment against a plain version that uses the tokenizers' own libraries."""

import hashlib
import os
from collections import Counter
from functools import partial

import pytest

from pulsepost.llm import token_alignment
from pulsepost.llm.token_alignment import byte_level, sentence_pieces, token_alignment as aligned

# Made-up texts: repeats, odd spaces, other scripts, strings that look like special tokens, and groups of many tokens.
TEXTS = [
    "The cat sat on the mat.", "The cat sat on the mat.", "The cat sat", None, "", " ", "  two  spaces ", "<|endoftext|> </s> <0x41> <unk>", "Größe 😀 naïve café\n\tEnd.",
    "日本語のテキストです。これは長い文章です。", "ﬁ ligature and ½", "zzzzqqqqxxxxjjjj" * 6, "a▁b", "The cat sat on the mat.\n" * 3,
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(texts, files):
    import sentencepiece
    from tokenizers import Tokenizer, pre_tokenizers

    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    byte_of, free = {}, 256
    for b in range(256):
        byte_of[chr(b) if b in printable else chr(free)] = b
        free += b not in printable
    assert set(byte_of) == set(pre_tokenizers.ByteLevel.alphabet())

    def bytes_b(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    cut = []
    for text in texts:
        groups = []
        if text:
            a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes_b(i)) for i in second.encode(text)]
            if b"".join(p for _, p in a) == b"".join(p for _, p in b) == (" " + text).encode():
                group, done_a, done_b = ([], []), 0, 0
                while a or b:
                    if done_a <= done_b and a:
                        i, p = a.pop(0)
                        group[0].append(i)
                        done_a += len(p)
                    else:
                        i, p = b.pop(0)
                        group[1].append(i)
                        done_b += len(p)
                    if done_a == done_b:
                        groups.append(group)
                        group = ([], [])
        cut.append(groups)
    links = [[(a, b) for g in groups for a in g[0] for b in g[1]] for groups in cut]
    count = Counter(pair for own in links for pair in set(own))
    most = {}
    for (a, _), n in count.items():
        most[a] = max(most.get(a, 0), n)
    out = {}
    for at, (groups, own) in enumerate(zip(cut, links)):
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out[at] = (
            sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(own), sum(count[p] == most[p[0]] for p in own), sum(count[p] for p in own),
            hashlib.sha256(written.encode()).hexdigest() if written else "",
        )
    return out


@pytest.mark.parametrize("limits", [{}, {"BLOCK": 60, "WIDE": 2, "COMMON": 5}])
def test_agrees_with_a_plain_version(spark, files, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(token_alignment, name, value)
    rows = spark.createDataFrame([(at, text, "clash") for at, text in enumerate(TEXTS)], "doc_id long, text string, copies string")
    found = aligned(rows, partial(byte_level, files[0]), partial(sentence_pieces, files[1])).collect()
    want = plain(TEXTS, files)
    assert {r.doc_id: tuple(r[1:]) for r in found} == want
    assert want[0][0] > 0 and want[3] == (0, 0, 0, 0, 0, 0, "")


def test_no_rows(spark, files):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert aligned(rows, partial(byte_level, files[0]), partial(sentence_pieces, files[1])).count() == 0
