"""Reports over whole tables with odd, few or no rows; all texts are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest

from martlet.llm import fingerprints, toxicity, warc, web_text

PAGES = "page_id long, url string, html string, text string, row string, payload string"
# "kept", "next" and "place" clash with names that the operator uses itself.
DOCUMENTS = "doc_id long, text string, lang string, source string, kept string, next string, place string"


def written(spark, folder: str, **tables: tuple[list[tuple], str]) -> str:
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("report", [fingerprints.fingerprint_report, toxicity.toxicity_report])
def test_reports_on_no_documents_are_empty(spark, scratch, report):
    tables = {"documents": ([], DOCUMENTS), "labels": ([], "doc_id long, quality int, toxic int")}
    assert report(spark, written(spark, scratch, **tables)).count() == 0


@pytest.mark.parametrize("report", [warc.archive_report, web_text.web_text_report])
def test_reports_on_no_pages_are_empty(spark, scratch, report):
    assert report(spark, written(spark, scratch, pages=([], PAGES))).count() == 0


@pytest.mark.parametrize("ids", [[None, None, None], [5, 3, None], [7, 7, 7], [2]])
def test_edited_texts_end_in_the_next_document(spark, scratch, ids):
    texts = ["first of all " * 9, "é" * 50, None][: len(ids)]
    rows = [(i, text, "en", "s", "k", "n", "p") for i, text in zip(ids, texts)]
    got = fingerprints.fingerprint_report(spark, written(spark, scratch, documents=(rows, DOCUMENTS))).collect()
    assert sorted(r.n_chars for r in got) == sorted(len(t or "") for t in texts)
    if ids == [5, 3, None]:
        ends = [texts[0][:78] + texts[1][:39], texts[1][:34], ""]
        want = {(i, hashlib.sha256(text.encode()).hexdigest()) for i, text in zip(ids, ends)}
        assert {(r.doc_id, r.edited_sha256) for r in got} == want
