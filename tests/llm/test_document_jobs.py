"""The jobs over a documents table, column by column, against plain versions on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
import time
import zlib
from collections import defaultdict

import pytest

from reelsift.llm import decontamination, exact_dedup, html_text, near_duplicates, packing, records, sharding, substring_dedup
from reelsift.llm.tokens import vocabulary_path


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(400)]
    out = {i: " ".join(draw.choices(words, k=draw.randint(1, 120))) for i in range(300)}
    passage = " ".join(draw.choices(words, k=16))
    copied = " ".join(draw.choices(words, k=90))
    for i in range(0, 300, 3):
        out[i] = copied if i % 2 else out[i] + " " + passage
    return out | {300: None, 301: "", 302: "x" * 9000}


@pytest.fixture(scope="module")
def base(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("documents"))
    rows = [(i, text, ("en", "fr", None)[i % 5 % 3], "web") for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    items = [("b", texts[0].split()[-16:]), ("a", texts[1].split()[:14]), (None, ["none"]), ("c", [])]
    spark.createDataFrame([(i, " ".join(words)) for i, words in items], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_copies(spark, base, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text or ""].append(i)
    got = {tuple(r)[:5] for r in exact_dedup.copy_groups(spark, base).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()}
    assert got == {(i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), sha(t or "")) for i, t in texts.items()}


def test_repeated_passages(spark, base, texts):
    first, want = {}, {}
    for i in sorted(texts):
        words = (texts[i] or "").split()
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k:k + 13]), i)
        gone = {k + j for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < i for j in range(13)}
        want[i] = (len(words), len(gone), sha(" ".join(w for k, w in enumerate(words) if k not in gone)))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in substring_dedup.repeated_passages(spark, base).collect()} == want


def test_benchmark_overlap(spark, base, texts):
    items = {"b": texts[0].split()[-16:], "a": texts[1].split()[:14]}
    got = {r.doc_id: r for r in decontamination.benchmark_overlap(spark, base).collect()}
    for i, text in texts.items():
        words, hit, names = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text or ""), set(), set()
        for name, item in items.items():
            for k in range(len(item) - 12):
                for at in range(len(words) - 12):
                    if words[at:at + 13] == item[k:k + 13]:
                        names.add(name)
                        hit.update(range(at, at + 13))
        assert (got[i].n_words, got[i].n_hit, got[i].n_items) == (len(words), len(hit), len(names))
        assert names <= set(got[i].near_items)
        assert got[i].items_sha256 == sha(",".join(sorted(names))) and got[i].contaminated == (0 < len(words) <= 20 * len(hit))


def test_records_and_packing(spark, base, texts):
    from tokenizers import Tokenizer

    coder, start = Tokenizer.from_file(vocabulary_path()), 0
    ids = {i: [*coder.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}
    crc = lambda some: zlib.crc32(b"".join(i.to_bytes(4, "little") for i in some))
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in records.document_records(spark, base).collect()}
    for i in sorted(ids):
        assert got[i] == (start, len(ids[i]), crc(ids[i]))
        start += len(ids[i])
    pieces = defaultdict(list)
    for r in packing.packed_documents(spark, base).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for i, own in ids.items():
        at = 0
        for k, (piece, start, length, check) in enumerate(sorted(pieces[i])):
            assert (piece, start, check) == (k, at, crc(own[at:at + length]))
            at += length
        assert at == len(own)


def test_equal_texts_share_a_shard(spark, base, texts):
    got = sharding.document_shards(spark, base, shards=4).collect()
    places, sizes, slots = defaultdict(set), defaultdict(int), defaultdict(list)
    for r in got:
        text = texts[r.doc_id] or ""
        assert (r.size, r.text_crc32, r.law) == (len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        places[text].add(r.shard)
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(got) == len(texts) and all(len(shards) == 1 for shards in places.values())
    largest = max(len(t.encode()) for t in texts.values() if t) / sum(sizes.values())
    assert len(sizes) == 4 and max(sizes.values()) < (0.25 + largest) * sum(sizes.values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_shards_of_a_target_size(spark):
    rows = spark.range(3000).selectExpr("id", "100L as size", "id % 7 as a", "xxhash64(id) as tie")
    got = sharding.kd_shards(rows, ["a"], "size", "tie", target_bytes=60_000).groupBy("shard").count().collect()
    assert len(got) == 5 and all(abs(r["count"] - 600) < 10 for r in got)
    assert sharding.kd_shards(rows.where("false"), ["a"], "size", "tie", shards=3).count() == 0


def test_links_inside_a_large_group(spark):
    draw = random.Random(6)
    words = [str(draw.randrange(10 ** 6)) for _ in range(60)]
    sets, rows = [], []
    for i in range(950):  # more than two blocks of near copies
        own = words.copy()
        for _ in range(draw.randrange(3)):
            own[draw.randrange(60)] = f"new{i}"
        rows.append((i, " ".join(own)))
        sets.append({hash(tuple(own[k:k + 5])) for k in range(56)})
    links = [0] * len(sets)
    for i, one in enumerate(sets):
        for j in range(i):
            shared = len(one & sets[j])
            if 4 * shared >= 3 * (len(one) + len(sets[j]) - shared):
                links[i], links[j] = links[i] + 1, links[j] + 1
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_links for r in got} == dict(enumerate(links)) and max(links) > 400


def test_pages_of_unclosed_tags_take_linear_time():
    start = time.monotonic()
    assert len(html_text.parse("<p>one</p>" + "a<b " * 250_000).texts) == 2
    assert time.monotonic() - start < 5
    shown = lambda page: [text for _, text in html_text.parse(page).texts]
    assert shown("<p>one</p><script>var x > 1; if (a<b) c") == ["one"]
    assert shown("<p>one</p><!-- two <b>three</b> four") == ["one"]
    assert shown("<p>one</p> two <b") == ["one", "two <b"]


def test_close_words_in_any_order(spark):
    item = [f"w{k}" for k in range(13)]
    spread = " ".join(f"{w} x x x x" for w in item)
    rows = [(1, " ".join(item)), (2, " ".join(reversed(item))), (3, spread), (4, " ".join(item[:-1])), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([("a", " ".join(item)), ("none", None)], "item_id string, text string")
    got = {r.doc_id: (r.items, r.near_items, r.n_hit) for r in
           decontamination.contamination(docs, items, decontamination.REACH).collect()}
    assert got == {1: (["a"], ["a"], 13), 2: ([], ["a"], 0), 3: ([], [], 0), 4: ([], [], 0), 5: ([], [], 0)}
