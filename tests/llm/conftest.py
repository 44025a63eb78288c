"""Texts that tests of the corpus operators share."""

import os
import re
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return WORD.findall((text or "").translate(SMALL))


@pytest.fixture
def documents(spark):
    """Makes a documents table with extra columns whose names the operators use themselves."""
    schema = "doc_id long, text string, lang string, source string, n_chars long, kept string, row int, `a.b` string"

    def make(rows):
        return spark.createDataFrame([(i, t, "en", None, len(t or ""), "x", 1, None) for i, t in rows], schema)
    return make
