"""Jobs over documents whose ids are missing or repeated, read from files."""

import re

import pytest

from entiloom.llm import licenses, near_duplicates, nearest, token_files

LICENSE = "This file is under the MIT License and the apache license; see MIT license"
TEXTS = [(None, LICENSE), (5, "nothing here at all"), (5, LICENSE), (None, None), (7, ""), (5, "one two three four five six"),
         (None, "one two three four five six"), (None, "alone in the world today"), (None, "alone in the world today"), (9, "One two THREE four five six")]


@pytest.fixture()
def folder(spark, tmp_path):
    docs = spark.createDataFrame([(*r, "x", k) for k, r in enumerate(TEXTS)], "doc_id long, text string, _row string, n int")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_licenses_describe_each_row_itself(spark, folder):
    def expected(doc_id, text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [i for i in range(len(words)) if words[i: i + 2] in (["mit", "license"], ["apache", "license"])]
        return doc_id, len(words), len(places), min(places, default=None), max(places, default=None), "apache,mit" if places else ""

    got = [tuple(r)[:6] for r in licenses.license_scan(spark, folder).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect()]
    assert sorted(got, key=str) == sorted((expected(*r) for r in TEXTS), key=str)


def test_near_duplicates_link_each_row_itself(spark, folder):
    got = [tuple(r) for r in near_duplicates.similar_documents(spark, folder).collect()]
    same, license_rows = [(5, 4, 5), (None, 4, 5), (9, 4, 5)], [(None, 12, 5), (5, 12, 5)]
    assert sorted(got, key=str) == sorted(
        [*same, *license_rows, (5, 2, 5), (None, 0, None), (7, 0, 7), (None, 3, None), (None, 3, None)], key=str)


def test_vectors_without_an_id_are_no_match(spark):
    rows = [(None, [9]), (1, [1]), (2, [2]), (2, [3])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<int>")
    got = sorted(tuple(r) for r in nearest.top_matches(vectors, vectors["vec_id"] == 1, 5).collect())
    assert [g[2:] for g in got] == [(2, 3), (2, 2)]


def test_many_short_documents_in_a_token_file(spark, tmp_path):
    (tmp_path / "a.bin").write_bytes(b"\x07\x00" + b"\x01\x00" * 1_500_000 + b"\x02\x00")
    found = token_files.document_lengths(spark, str(tmp_path), 1, block_tokens=1 << 20)
    assert found.count() == 1_500_001
    assert sorted(tuple(r)[1:] for r in found.where("n_tokens > 0").collect()) == [(0, 0, 1, True), (1_500_000, 1_500_001, 1, False)]
