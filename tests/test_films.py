"""Film operators against plain versions, on made-up rows with very active users and common titles."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from reelsift.operators import films


def test_similar_films_with_a_user_who_likes_everything(spark):
    draw = random.Random(1)
    likes = [(user, draw.randrange(60)) for user in range(80) for _ in range(4)] + [(99, film) for film in range(60)] * 2
    likes += [(None, 1), (5, None), (100, 700)]
    table = spark.createDataFrame(likes, "user_id long, film_id long")
    by_user, fans, shared = defaultdict(set), Counter(), Counter()
    for user, film in likes:
        if user is not None and film is not None:
            by_user[user].add(film)
    for liked in by_user.values():
        fans.update(liked)
        shared.update(combinations(sorted(liked), 2))
    pairs = films.films_liked_together(table.dropna().distinct(), block=7)
    assert {(r.film_a, r.film_b): r.users_both for r in pairs.collect()} == shared
    want = {}
    for film in fans:
        near = [(-n / (fans[a] + fans[b] - n + 10), b if a == film else a, n) for (a, b), n in shared.items() if film in (a, b)]
        want |= {(film, rank): (other, n, -s) for rank, (s, other, n) in enumerate(sorted(near)[:3], 1)}
    got = {(r.film_id, r.rank): (r.similar_film_id, r.users_both, r.similarity) for r in films.similar_films(table, 3).collect()}
    assert got.keys() == want.keys() and 700 not in {film for film, _ in got}
    assert all(got[key] == pytest.approx(want[key]) for key in want)


@pytest.mark.parametrize("max_broadcast", [1000, 0])
def test_titles(spark, max_broadcast):
    catalogue = spark.createDataFrame([(1, "The Night"), (2, "the  night "), (3, "Été"), (4, "Ete")], "film_id long, title string")
    rows = [(1, "THE\n NIGHT", 2), (2, "The Night", 3), (3, "The Night", None), (4, " été", 1), (5, "Unknown", 4), (6, "ete", None)]
    rows += [(i, "été", None) for i in range(10, 200)]
    got = films.link_titles(spark.createDataFrame(rows, "review_id long, title string, film_id long"), catalogue, max_broadcast).collect()
    found = {r.review_id: (r.candidates, r.named_film_id) for r in got}
    assert len(got) == len(rows)
    assert [found[i] for i in range(1, 7)] == [(2, 2), (2, None), (2, None), (1, 3), (0, None), (1, 4)]
    assert {found[i] for i in range(10, 200)} == {(1, 3)}


def test_aspects_take_the_tone_of_their_neighbours(spark):
    lexicon = spark.createDataFrame([("good", 2.0, "word"), ("bad", -2.0, "word"), ("score", 1.0, "word"), ("not", None, "negator")],
                                    "word string, valence double, kind string")
    rows = [(1, "good plot bad good cast", 7), (2, "not good script", 7), (3, "score", 7), (4, None, 7), (5, "", 7),
            (6, "good one two three four five plot", 8), (7, "plot " * 500 + "good", 8)]
    clean = spark.createDataFrame(rows, "review_id long, review_clean string, film_id long")
    got = Counter((r.review_id, r.aspect, r.tone) for r in films.aspect_mentions(clean, lexicon).collect())
    assert got == {(1, "story", 1): 1, (1, "acting", 1): 1, (2, "story", -1): 1, (3, "music", 0): 1, (6, "story", 0): 1,
                   (7, "story", 0): 495, (7, "story", 1): 5}
