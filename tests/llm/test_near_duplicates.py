"""Links between near duplicates, on texts made up for these tests."""

from itertools import count

from bugsift.llm.near_duplicates import near_duplicate_components, shingles


def test_texts_of_one_group_link_without_its_first(spark):
    for i in count():
        start = [f"v{i}w{k}" for k in range(10)]
        texts = [" ".join([*start, *end]) for end in (["x", "y", "z"], ["k", "l", "m"], ["k", "l", "n"])]
        if len({tuple(shingles(t)[:3]) for t in texts}) == 1:  # the same prefix
            break
    # One text in each partition, so that no shingle counts as common.
    rows = spark.sparkContext.parallelize(list(enumerate(texts, 1)), 3)
    result = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in result} == {1: 1, 2: 2, 3: 2}
