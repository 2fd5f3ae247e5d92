"""Brands are found in texts by letters that their patterns need, with the same result as trying every pattern."""

import random
import re

import pytest
from pyspark.sql import functions as F

from storelift.operators.identity import named_brands, required_letters


@pytest.mark.parametrize("pattern, letters", [
    (r"crunch(ly|ley)", "crunch"), (r"sol\s*y\s*sal", "sol"), (r"^Abc$", "abc"), (r"[xyz]def(gh(i)j)*klmno", "klmno"),
    (r"ab+cdef?", "cde"), (r"abc*?def{2}gh", ""), (r"oat|wise", ""), (r"\Qabc\E", ""), (r"\x41bcd", ""), (r"(?x)foo # comment", ""), ("", ""),
])
def test_required_letters(spark, pattern, letters):
    assert spark.range(1).select(required_letters(F.lit(pattern))).first()[0] == letters


@pytest.mark.parametrize("general", [[], ["a|zz", "x?y"]])
def test_many_brands_match_as_if_each_was_tried(spark, general):
    draw = random.Random(5)
    names = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(3, 6))) for _ in range(10_000)]
    patterns = [draw.choice([name, rf"{name[:3]}\s*{name[3:]}", f"{name}(s|es)?", f"^{name}"]) for name in names] + general
    texts = ["", None, "1,250", "ABC", "abc def"] + [" ".join(draw.choice(names) for _ in range(2)).title() for _ in range(60)]
    brands = spark.createDataFrame([(str(i), p) for i, p in enumerate(patterns)] + [("none", None), (None, "abc")], "brand string, brand_regex string")
    found = {tuple(row) for row in named_brands(spark.createDataFrame([(t,) for t in texts * 2], "text string"), brands).collect()}
    compiled = [re.compile(p, re.IGNORECASE) for p in patterns]
    assert found == {(t, str(i)) for t in texts if t is not None for i, p in enumerate(compiled) if p.search(t)}
    assert len(found) > 60
