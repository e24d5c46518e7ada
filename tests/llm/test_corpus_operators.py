"""The corpus operators against brute force, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from reelsift.llm import (attention, decontamination, exact_dedup, html_text, language_id, lm_scoring, near_duplicates,
                          packing, records, sharding, substring_dedup)
from reelsift.llm.common import distinct_hashes
from reelsift.llm.labelled_pages import labelled_pages
from reelsift.llm.tokens import vocabulary_path

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def texts() -> dict[int, str | None]:
    """Made-up texts: nulls, empty and very long ones, copies, near copies and shared passages."""
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdeé.") for _ in range(draw.randint(1, 7))) for _ in range(300)]
    passage = " ".join(draw.choices(words, k=20))
    out: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "One", 5: "word " * 9000, 6: "x" * 20000}
    for i in range(7, 90):
        own = draw.choices(words, k=draw.randint(1, 80))
        out[i] = " ".join(own)
        if i % 5 == 0:
            out[i] = out[i - 1]
        elif i % 5 == 1 and out[i - 1]:
            near = out[i - 1].split(" ")
            near[draw.randrange(len(near))] = "changed"
            out[i] = " ".join(near)
        elif i % 5 == 2:
            out[i] += "\n" + passage
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else "fr", i) for i, t in texts().items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, row int").repartition(3).cache()


def test_exact_copies_leave_the_largest_id(docs):
    want: dict[str, list[int]] = {}
    for i, t in texts().items():
        want.setdefault(t or "", []).append(i)
    for limit in (1 << 20, 2000):  # the second spills, again and again
        got = exact_dedup.keep_one_of_each(docs, table_bytes=limit).collect()
        assert {r.doc_id: r.group_size for r in got} == {max(v): len(v) for v in want.values()}
        assert all(r.row == r.doc_id for r in got)


def test_repeated_passages_stay_in_the_first_document(docs):
    words, first = {i: WORDS.findall(t or "") for i, t in texts().items()}, {}
    for i, w in sorted(words.items()):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    for r in substring_dedup.remove_repeats(docs).collect():
        w = words[r.doc_id]
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < r.doc_id for j in range(13)}
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
        assert r.text == " ".join(x for k, x in enumerate(w) if k not in gone)


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for i, t in texts().items():
        w = WORDS.findall((t or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    group, links = {i: i for i in sets}, dict.fromkeys(sets, 0)
    for i in sets:
        for j in sets:
            if j < i and sets[i] and 4 * len(sets[i] & sets[j]) >= 3 * len(sets[i] | sets[j]):
                links[i], links[j] = links[i] + 1, links[j] + 1
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert {r.doc_id: r.n_links for r in got} == links


def test_benchmark_passages(spark, docs):
    rows = texts()
    items = spark.createDataFrame([(1, rows[12]), (2, "ONE"), (3, None), (4, " ".join(rows[17].split()[-15:]))], "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    index = decontamination.build_index(docs)
    got = {r.doc_id: r for r in decontamination.find_passages(index, items, reach=20).collect()}
    for i, t in rows.items():
        w, hit, names = word.findall((t or "").lower()), set(), set()
        for item in items.collect():
            q = word.findall((item.text or "").lower())
            n = min(13, len(q))
            for k in range(len(q) - n + 1 if n else 0):
                for at in range(len(w) - n + 1):
                    if w[at:at + n] == q[k:k + n]:
                        hit.update(range(at, at + n))
                        names.add(str(item.item_id))
        assert (got[i].n_words, got[i].hits, got[i].items) == (len(w), sorted(hit), sorted(names))
        assert names <= set(got[i].near_items)


def test_tokens_survive_packing_and_files(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(vocabulary_path())
    coder.encode_special_tokens = True
    ids = {i: [*coder.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts().items()}
    folder = str(tmp_path / "records")
    files = records.write_records(docs, folder, vocabulary_path())
    start = 0
    for r in records.read_records(files, folder).orderBy("doc_id").collect():
        assert (r.start, r.n_tokens) == (start, len(ids[r.doc_id]))
        start += r.n_tokens
    key, found = records.read_record(folder, files.orderBy("file").first().file, 1, 2)
    assert found.tolist() == ids[key]

    bins: dict[int, list] = {}
    for r in packing.pack(packing.document_pieces(docs, vocabulary_path()).cache()).collect():
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in bins.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert ends[-1] <= 2048 and [0, *ends[:-1]] == [at for at, _ in sorted(parts)]
    assert sum(n for parts in bins.values() for _, n in parts) == start
    assert len(bins) <= -(-start // 2048) + 1


def test_damaged_records_are_found(tmp_path):
    data = bytearray(records.frame(b"payload"))
    data[14] ^= 1
    path = tmp_path / "damaged"
    path.write_bytes(data)
    with path.open("rb") as stream, pytest.raises(ValueError, match="damaged record"):
        next(records.read_frames(stream))


def test_shards_are_equal_and_numbered(spark):
    rows = spark.range(20000).selectExpr("id as doc_id", "100 + id % 400 as size", "if(id % 3 = 0, 0, id) as width",
                                         "xxhash64(if(id % 3 = 0, 0, id)) as tie")
    placed = sharding.number_rows(sharding.kd_shards(rows, ["size", "width"], "size", "tie", shards=6), "shard", "doc_id", "slot")
    got = placed.groupBy("shard").agg({"size": "sum", "slot": "max", "*": "count"}).collect()
    sizes = [r["sum(size)"] for r in got]
    assert len(sizes) == 6 and max(sizes) < 1.03 * min(sizes)
    assert all(r["max(slot)"] == r["count(1)"] - 1 for r in got)


def test_languages(spark):
    draw = random.Random(1)
    stems = {"en": ["the", "and", "with", "house", "water"], "fr": ["les", "dans", "avec", "maison", "été"]}
    rows = [(i, " ".join(draw.choices(stems[lang], k=60)), lang) for i in range(60) for lang in stems]
    samples = language_id.language_samples(spark.createDataFrame(rows[:80], "i long, text string, lang string"))
    tests = spark.createDataFrame([*rows[80:], (98, None, "und"), (99, "12 !", "und")], "i long, text string, lang string")
    assert language_id.identify(tests, samples).where("lang != lang_pred").count() == 0


def test_scores_beat_word_counts_and_empty_tables_work(spark, docs):
    got = lm_scoring.score_texts(docs, vocabulary_path()).collect()
    assert len(got) == len(texts()) and all(r.score < 0 for r in got)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {i: [*WORDS.findall((t or "").translate(lower)), None] for i, t in texts().items()}
    held_out = {i for i in tokens if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(t for i, own in tokens.items() if i not in held_out for t in own)
    total = counts.total()
    for r in got:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            r.doc_id in held_out, len(own), sum(t in counts for t in own), total)
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    none = docs.where("false")
    for operator in (exact_dedup.keep_one_of_each, substring_dedup.remove_repeats, near_duplicates.near_duplicate_groups,
                     lambda d: lm_scoring.score_texts(d, vocabulary_path()),
                     lambda d: packing.pack(packing.document_pieces(d, vocabulary_path()))):
        assert operator(none).count() == 0


def test_a_rare_language_does_not_weaken_the_others(spark):
    draw = random.Random(1)
    stems = {"en": ["the", "and", "with", "house", "water"], "fr": ["les", "dans", "avec", "maison", "été"]}
    rows = [(" ".join(draw.choices(stems[lang], k=60)), lang) for _ in range(60) for lang in stems]
    samples = language_id.language_samples(spark.createDataFrame([*rows[:80], ("the house", "eng")], "text string, lang string"))
    assert len(samples["eng"]) == 9 and min(len(samples["en"]), len(samples["fr"])) > 8000
    found = language_id.identify(spark.createDataFrame(rows[80:], "text string, lang string"), samples)
    assert found.where("lang != lang_pred or rejected").count() == 0


def test_the_language_model_learns_from_whole_texts(spark):
    held_out = next(i for i in range(99) if zlib.crc32(str(i).encode()) % lm_scoring.FOLDS == lm_scoring.HELD_OUT_FOLD)
    rows = [(held_out, "left right " * 50), (held_out + 1, "word " * 2000 + "left right " * 3000)]
    got = {r.doc_id: r for r in lm_scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary_path(), passes=60).collect()}
    assert got[held_out].held_out and not got[held_out + 1].held_out
    # The order of the words is only known from far behind the start of the long text.
    assert got[held_out].score > got[held_out].base_score + 5


def test_distinct_hashes_also_where_only_low_bits_differ():
    draw = np.random.default_rng(1)
    for hashes in (draw.integers(0, 1 << 63, 500, np.uint64)[draw.integers(0, 500, 3000)], draw.integers(0, 50, 3000).astype(np.uint64), np.zeros(0, np.uint64)):
        for got, expected in zip(distinct_hashes(hashes), np.unique(hashes, return_index=True, return_inverse=True), strict=True):
            assert np.array_equal(got, expected)


def test_windows_that_leave_their_text_see_nothing_outside():
    draw = np.random.default_rng(1)
    emit = draw.dirichlet(np.ones(9), 4).T.astype(np.float32)
    model = attention.new_model(draw.dirichlet(np.ones(4), 9).astype(np.float32), emit)
    model.value[:] = draw.normal(0, 1, (9, 4))
    ids = np.concatenate([np.append(draw.integers(0, 8, size), 8) for size in (200, 5, 0, 70)]).astype(np.int32)
    edges = np.cumsum([0, 201, 6, 1, 71])
    alone = [model.score(ids[a:b], np.array([0, b - a])) for a, b in zip(edges, edges[1:])]
    assert np.allclose(model.score(ids, edges), np.concatenate(alone), rtol=1e-5)


def test_main_text():
    model = html_text.train(labelled_pages())
    page = ("<html><head><title>Name</title><script>a<b</script></head><body><nav><a href=/>Home</a></nav><article><h1>Fish &amp; chips</h1>"
            "<p>First  <b>part.<br><p>Second&nbsp;part.</p><div class='comments'><p>I liked it a lot.</p></div></article><footer>End</footer>")
    assert model.main_text(page) == "Fish & chips\nFirst part.\nSecond part."
    assert model.main_text("") == ""


def test_text_behind_drawings_and_in_formulas_is_kept():
    texts = lambda page: " ".join(text for _, text in html_text.parse(page).texts)
    assert texts("<p>One <svg class='icon' viewBox=\"0 0 1 1\"/>two <math/>three</p><p>four</p>") == "One two three four"
    assert texts("<p>One <svg><text>drawn</text></svg>two <svg href=a/>drawn</svg>three</p>") == "One two three"
    assert texts("<p>If <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x = 2</annotation></semantics></math> then</p>") == "If x=2 then"
