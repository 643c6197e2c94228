"""Removal of repeated passages, on texts made up for these tests."""

import pytest

from bugsift.llm.line_dedup import remove_repeated_chunks


def lines(name, n_lines, n_words):
    return "\n".join(" ".join(f"{name}{i}x{k}" for k in range(n_words)) for i in range(n_lines))


def test_passages_of_short_lines_are_cut_whole(spark):
    shapes = [(3, 20), (2, 30), (12, 5), (2, 10), (7, 3), (4, 45)]
    rows = []
    for i, (n_lines, n_words) in enumerate(shapes):
        for copy in range(4):
            passage = lines(f"p{i}", n_lines, n_words)
            rows.append((10 * i + copy, f"{lines(f'a{i}c{copy}', copy, 7)}\n{passage}\n{lines(f'b{i}c{copy}', 2, 4)}", passage))
    result = {r["doc_id"]: r for r in remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string, passage string")).collect()}
    for doc_id, text, passage in rows:
        copied = doc_id % 10 > 0
        assert result[doc_id]["text"] == (text.replace(passage + "\n", "") if copied else text)
        assert result[doc_id]["n_chars_removed"] == (len(passage) if copied else 0)


@pytest.mark.parametrize("times, left", [(3, 3), (40, 4)])
def test_a_repeated_line_keeps_one_passage(spark, times, left):
    line = "one two three four five"
    docs = spark.createDataFrame([(1, "\n".join([line] * times))], "doc_id long, text string")
    assert remove_repeated_chunks(docs).first()["text"].split() == (line.split() * left)
