"""The inlined stopword lookup and the anti-join used for large stopword tables agree."""

from __future__ import annotations

import os

import pytest

from reelsift.operators import cleaning
from reelsift.plans import inputs
from reelsift.sources.tables import read_table


@pytest.mark.parametrize("keep_case", [False, True])
def test_join_path_equals_inline_path(spark, data_root, keep_case):
    base = os.path.join(data_root, "odd")
    table = read_table(spark, base, "stopwords")
    inline = cleaning.stopword_list(table)
    joined = cleaning.stopword_list(table, max_inline=5)
    assert isinstance(inline, list) and not isinstance(joined, list)
    lat = inputs.latest(spark, base, ["review"])
    a = sorted(map(tuple, cleaning.clean_reviews(lat, inline, keep_case).collect()), key=repr)
    b = sorted(map(tuple, cleaning.clean_reviews(lat, joined, keep_case).collect()), key=repr)
    assert a == b and len(a) > 0
