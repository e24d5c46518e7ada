"""Token ids, spelling variants and hard negatives against plain versions, on made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelsift.llm.hard_negatives import hard_negatives
from reelsift.llm.spelling import spelling_variants
from reelsift.llm.subwords import decode_ids, encode_texts, vocabulary_path
from reelsift.llm.word_lexicon import WordLexicon, compile_lexicon


def test_lexicon_finds_its_words_only(tmp_path):
    draw = random.Random(2)
    words = {bytes(draw.choices(b"abc", k=draw.randint(1, 6))): [draw.randrange(99) for _ in range(draw.randint(0, 3))] for _ in range(400)}
    held = dict(list(words.items())[::2])
    (tmp_path / "words").write_bytes(compile_lexicon(held.items()))
    lexicon, data = WordLexicon(str(tmp_path / "words")), b"".join(words)
    ends = np.cumsum([len(word) for word in words])
    found = lexicon.find(np.frombuffer(data, np.uint8), ends - [len(word) for word in words], ends)
    for word, place in zip(words, found.tolist(), strict=True):
        assert (place >= 0) == (word in held)
        assert place < 0 or lexicon.ids[lexicon.first[place]:lexicon.first[place + 1]].tolist() == held[word]


@pytest.mark.parametrize("words", [0, 50, 1 << 16])
def test_ids_match_the_tokenizer(spark, words):
    from tokenizers import Tokenizer

    coder, draw = Tokenizer.from_file(vocabulary_path()), random.Random(words)
    parts = [*"abcxyzABC'|<>.,=0123 \n\t", "'s", "'ll", "<|endoftext|>", "<|ENDOFTEXT|>", "é", "É", "J̌", "̸", "İ", " ",
             "​", "1️⃣", "😀", "中文", "ß", "Σ", "\x1c", "\x85", "가", "²", "the ", "House ", "\x00"]
    texts = [None, "", " ", "x" * 3000, "!" * 500, *("".join(draw.choices(parts, k=draw.randint(1, 30))) for _ in range(500))]
    rows = [(None if i == 7 else i // 2, text, i, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids long, decoded string")
    got = decode_ids(encode_texts(docs, vocabulary_path(), words), vocabulary_path())
    want = Counter()
    for doc_id, text, *_ in rows:
        ids = coder.encode(text or "", add_special_tokens=False).ids
        want[doc_id, tuple(ids), coder.decode(ids, skip_special_tokens=False)] += 1
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in got.collect()) == want
    assert encode_texts(docs.where("false"), vocabulary_path()).count() == 0


def plain_variants(texts, min_length, times):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in counts.items() if n >= 2 and len(word) >= min_length}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    forms, out = {}, {}
    for word, n in counts.items():
        others = [other for other in counts if near(word, other)]
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= times * n else None
        out[word] = (forms[word], n, len(others), counts.get(forms[word]))
    for word in out:
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (*out[word], root)
    return out


def test_spelling_variants(spark):
    draw = random.Random(5)
    stems = ["".join(draw.choices("aaabé", k=k)) for k in (1, 2, 3, 4, 5, 6, 9, 9, 10, 10, 11, 12) for _ in range(6)]
    words = [stem for k, stem in enumerate(stems) for _ in range(1 + 4 ** (k % 6))] + ["b" * 2000, "b" * 2001] * 2
    draw.shuffle(words)
    texts = [None, "", "12 !", *(" ".join(words[i:i + 90]).replace("ab", "Ab") for i in range(0, len(words), 90))]
    docs = spark.createDataFrame([(text, 1, "a") for text in texts], "text string, id long, word string")
    got = {r.word: (r.form, r.n, r.n_near, r.form_n, r.root) for r in spelling_variants(docs, min_length=2, times=4).collect()}
    want = plain_variants(texts, 2, 4)
    assert got == want and len({row[-1] for row in want.values()}) < len(want)
    assert spelling_variants(docs.where("false")).count() == 0


def test_hard_negatives(spark):
    draw = random.Random(4)
    rows = [(i, draw.randrange(3), [draw.gauss(i % 5 == k, 0.3) for k in range(20)]) for i in range(600)]
    rows += [(i, 1, rows[3][2]) for i in range(600, 700)]  # one vector many times
    odd = [(900, None, [1.0] * 20), (901, 1, None), (902, 1, [None] + [1.0] * 19), (903, 1, [float("nan")] * 20), (904, 2, [float("-inf")]),
           (None, 1, [1.0] * 20), (905, 1, [0.5] * 3), (906, 2, [])]
    table = spark.createDataFrame([(*row, "x", 0) for row in rows + odd], "id long, label int, vector array<double>, rank string, score int")
    got = hard_negatives(table, F.col("id") % 50 == 0, positives=3, negatives=4)
    vectors = {i: (label, [math.floor(256 * v) for v in vector]) for i, label, vector in [*rows, (905, 1, [0.5] * 3), (906, 2, [])]}
    want = set()
    for a in range(0, 900, 50):
        if a in vectors:
            score = {i: sum(x * y for x, y in zip(vector, vectors[a][1])) for i, (_, vector) in vectors.items() if i != a}
            order = sorted(score, key=lambda i: (-score[i], i))
            for p in [i for i in order if vectors[i][0] == vectors[a][0]][:3]:
                fits = [i for i in order if vectors[i][0] != vectors[a][0] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
                want |= {(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(fits[:4])}
    found = [tuple(r) for r in got.collect()]
    assert set(found) == want and len(found) == len(want) > 50
    assert hard_negatives(table.where("false"), F.col("id") % 50 == 0).count() == 0
