"""Licence notices over several lines and with similar names, in texts made up for these tests."""

import pytest

from bugsift.llm.license_scan import TEMPLATES, scan_licenses

BSD = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions
# are met:"""


def test_wrapped_notices_and_similar_names(spark):
    texts = {BSD: "bsd", "Released under the Apache License": "apache", "Licensed under CC BY 4.0": "", "Licensed under CC\nBY-NC 4.0": "cc-by-nc"}
    texts |= {"before it\n" + text.replace(" ", "\n") + "\nafter it": label for label, text in TEMPLATES}
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["labels"] for r in rows] == list(texts.values())
    assert rows[0]["score"] == pytest.approx(1)
