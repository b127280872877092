"""Candidates of the secret scan. All credentials are made up for the test."""

import pytest

from velocitas.llm import secrets


@pytest.mark.parametrize(
    "text, value",
    [
        ("é password=S3cretPass1 x", "S3cretPass1"),
        ("PASSWORD: horsebattery.", "horsebattery"),
        ("db_password = 'a!b@c#d$ e.f'", "a!b@c#d$ e.f"),
        ('{"key":12,"auth_token":"x.y"}', "x.y"),
        ("?key=1&pwd=ab!", "ab!"),
        ("Authorization: Bearer abc.def", "abc.def"),
    ],
)
def test_values_of_secret_names_are_candidates(spark, text, value):
    docs = spark.createDataFrame([(1, text, None)], "doc_id long, text string, source string")
    found = [(r.start, r.end, r.value) for r in secrets.candidates(docs).collect()]
    assert (text.index(value), text.index(value) + len(value), value) in found
    assert len(set(found)) == len(found) and all(text[a:b] == v for a, b, v in found)
