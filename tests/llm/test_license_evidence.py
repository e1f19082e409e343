"""Evidence for known licences: equal to SQL on the stored tables, and right on made-up texts."""

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from tonal.llm import queries
from tonal.llm.license_evidence import LICENSE_EVIDENCE, license_evidence


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_documents(spark, scale):
    found = queries.licensed_documents(spark, data_dir(scale))
    assert found.count() > 20
    assert_same_rows(found, duck(data_dir(scale)), LICENSE_EVIDENCE)


LICENSES = [  # made up for the test
    ("A-1", "Able License", "Able License\n\nDo as you like.\n\nKeep this notice."),
    ("A-2", "Able License, Version 2", "Able License, Version 2\n\nDo as you like.\n\nPay nothing."),
    ("A-3", "The Able License", None), ("N", None, "***"), ("E", "--", "")]


def test_made_up_documents(spark):
    known = spark.createDataFrame(LICENSES, "license_id string, title string, text string")
    texts = {
        1: "# ABLE  license\n#\n# do as you\n# like\n#\n# KEEP this notice!", 2: "Pay nothing.\r\n \r\nPay nothing.", 3: "able\nlicense version 2",
        4: "able\n\nlicense", 5: "Able Licenses", 6: None, 7: "", 8: "*** \n\n\n ---", 9: "Able License Do as you like Keep this notice",
        10: "Do as you like", 11: "By the Able License, the ABLE LICENSE.", 12: "\n" * 300_000 + "x " * 300_000 + "\n \n\nKeep this notice"}
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()] + [(2, texts[2], "x", 1)],
                                 "doc_id long, text string, license_id string, parts int")
    found = {(r.doc_id, r.license_id): (r.named, r.held, r.own_blocks) for r in license_evidence(docs, known).collect()}
    assert found == {
        (1, "A-1"): (True, True, 2), (2, "A-2"): (False, False, 1), (3, "A-1"): (True, False, 0), (3, "A-2"): (True, False, 1),
        (9, "A-1"): (True, True, 0), (11, "A-1"): (True, False, 0), (11, "A-3"): (True, False, 0), (12, "A-1"): (False, False, 1)}
    assert license_evidence(docs.limit(0), known).count() == license_evidence(docs, known.limit(0)).count() == 0
