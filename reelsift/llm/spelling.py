"""Spelling variants: finds the words of a corpus that differ by one character."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.common import map_batches, stored
from reelsift.operators.reviews import dense_row_ids

# Shorter words have too many unrelated neighbours, and single occurrences say nothing.
MIN_LENGTH, MIN_COUNT = 7, 2
# A word is taken for a variant of a neighbour that is at least this many times as frequent.
TIMES = 10
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Trie nodes up to this depth are numbered by their characters, a byte each.
_PACKED = 7


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of all texts with their number of occurrences: word, n.

    A word is a maximal run of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased.
    Null and empty texts have none.
    """
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _UPPER.lower()), F.lit(f"[a-z\\u00C0-\\u00FF]{{{min_length},}}"), F.lit(0))
    return (docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def _node_numbers(part: int) -> Callable[[str], list[int]]:
    """A function that numbers the trie nodes on the path of each word, when words come in order.

    A node not deeper than ``_PACKED`` has its characters as its number. A deeper one gets the next
    number of the task, which sees all words below it; only the last word's path is kept.
    """
    before, path, following = "", [0], 1 << 62 | part << 40

    def number(word: str) -> list[int]:
        nonlocal before, path, following
        shared = next((i for i, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
        path, before = path[:shared + 1], word
        for depth in range(shared, len(word)):
            if depth < _PACKED:
                path.append(path[-1] << 8 | ord(word[depth]))
            else:
                path.append(following)
                following += 1
        return path

    return number


def _trie_paths(words: DataFrame) -> DataFrame:
    """For (id, word): id, the trie nodes from the empty prefix to the whole word, and for every
    character whether the one before it is the same."""
    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = _node_numbers(TaskContext.get().partitionId())
        for batch in batches:
            texts = batch.column(1).to_pylist()
            again = [[a == b for a, b in zip(" " + text, text)] for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(number, texts), pa.list_(pa.int64())), pa.array(again, pa.list_(pa.bool_()))],
                ["id", "nodes", "again"])

    ordered = words.repartition(F.substring("word", 1, _PACKED)).sortWithinPartitions("word")
    return stored(map_batches(ordered.select("id", "word"), walk, "id long, nodes array<long>, again array<boolean>"), "trie-paths")


def neighbours(words: DataFrame) -> DataFrame:
    """The words that are one inserted, deleted or replaced character away, for (id, word) rows.

    Returns id, n_near, their number, and nearest, the smallest id among them; words without any
    have no row. ``words`` has each word once, of characters below U+0100, and no id twice.

    Every prefix is a node in the trie of all words and every suffix a node in the trie of all
    reversed words. A word gives the pair of nodes around each of its characters, and the pair at
    each of its cuts. Two words with the same pair around a character differ by that character; a
    word with a pair around a character that is another word's cut is that word plus the character.
    So equal pairs of integers are exactly the neighbours. A pair leaves room for one character,
    which bounds its words by the number of letters, however many words there are.
    """
    backward = _trie_paths(words.select("id", F.reverse("word").alias("word")))
    paths = _trie_paths(words).join(backward.select("id", F.reverse("nodes").alias("tails")), "id")
    size = F.size("again")
    around = F.arrays_zip(F.slice("nodes", 1, size).alias("p"), F.slice("tails", 2, size).alias("s"), F.col("again").alias("again"))
    cuts = F.arrays_zip(F.col("nodes").alias("p"), F.col("tails").alias("s"))
    pairs = paths.select("id", F.inline(around)).unionAll(
        paths.select("id", F.inline(cuts)).withColumn("again", F.lit(None).cast("boolean")))

    # Without one character of a run of equal ones a word is the same whichever is left out, so
    # only the first of them counts.
    without = F.max(F.when(F.col("again").isNull(), F.col("id"))).alias("without")
    groups = (pairs.groupBy("p", "s")
              .agg(F.collect_list(F.struct("id", "again")).alias("members"), without,
                   F.count(F.when(~F.col("again"), 1)).alias("longer"))
              .where(F.size("members") > 1)
              .withColumn("one_more", F.array_sort(F.transform(F.filter("members", lambda m: m["again"].isNotNull()), lambda m: m["id"]))))
    first, second = F.get("one_more", F.lit(0)), F.get("one_more", F.lit(1))
    found = groups.select(F.inline("members"), "without", "longer", F.size("one_more").alias("same"), first.alias("first"), second.alias("second"))
    shorter = F.col("again").isNull()
    near = F.when(shorter, F.col("longer")).otherwise(
        F.col("same") - 1 + F.when(F.col("without").isNotNull() & ~F.col("again"), 1).otherwise(0))
    other = F.when(F.col("first") == F.col("id"), F.col("second")).otherwise(F.col("first"))
    nearest = F.when(shorter, F.col("first")).otherwise(F.least(other, "without"))
    return (found.select("id", near.alias("near"), nearest.alias("nearest"))
            .groupBy("id").agg(F.sum("near").alias("n_near"), F.min("nearest").alias("nearest")).where("n_near > 0"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each (id, form) link leads to: id, root.

    Each round doubles the steps taken. Forms are many times as frequent as their variants, so the
    longest way has few steps and no way leads back.
    """
    links = stored(forms.select("id", F.col("form").alias("root")), "roots")
    while True:
        onward = links.select(F.col("id").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = stored(links.join(onward, "root", "left").select("id", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, times: int = TIMES) -> DataFrame:
    """Every frequent enough word of all texts, and the word that it is probably a variant of.

    Returns word, form, root, n, n_near and form_n. ``n`` counts the occurrences of the word and
    ``n_near`` the words one character away. ``form`` is the most frequent of those, in
    code-point order if several are, provided that it is at least ``times`` as frequent, else null;
    ``form_n`` is its count. ``root`` follows the forms to the last, and is the word itself if it has
    none. Only the column ``text`` is read; see ``count_words`` for what a word is.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    # Numbered by frequency, so that the smallest number among the neighbours is the candidate.
    counted = stored(count_words(docs, min_length, min_count), "words")
    words = stored(dense_row_ids(counted, F.desc("n"), F.asc("word")), "numbered-words")
    near = stored(neighbours(words), "neighbours")
    targets = words.select(F.col("id").alias("nearest"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    judged = stored(words.join(near, "id", "left").join(targets, "nearest", "left")
                    .withColumn("varies", F.coalesce(F.col("form_n") >= times * F.col("n"), F.lit(False))), "judged-words")
    roots = _roots(judged.where("varies").select("id", F.col("nearest").alias("form")))
    named = roots.join(words.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").select("id", "root_word")
    return judged.join(named, "id", "left").select(
        "word", F.when(F.col("varies"), F.col("form")).alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("varies"), F.col("form_n")).alias("form_n"))
