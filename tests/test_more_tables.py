import numpy as np
import pandas as pd

from sparkwright.plans import campaigns as CP


def test_every_campaign_row_is_in_a_document_or_in_quarantine(spark, scratch_dir):
    """Users made up for the test: whole, cut off, followed by more text, not an object, with other types."""
    ann, other = '{"username": "ann", "age": 30, "name": null}', '{"age": 30, "username":"ann"}'
    bad = ['{"username": "ann"', ann + " x", ann + ann, ann + "," + ann, ann + "] }", ann + "} ]", "[1]", "3", "null", "", "{'username': 'ann'}"]
    users = [ann, other, ann, '{"username": "ann", "age": 31}', "{}", *bad, None]
    rows = spark.createDataFrame([(f"c{i % 3}", 10 - i, i, i, i, u) for i, u in enumerate(users)],
                                 "cmp_name string, cmp_bgt bigint, cmp_spent bigint, cmp_clicks bigint, cmp_impr bigint, user string")
    out = CP.write_user_documents(rows, scratch_dir)
    got = {(r.username, r.age): r for r in spark.read.schema(CP.USER_DOCUMENT).json(out["documents"]).collect()}
    assert {k: r.n_campaigns for k, r in got.items()} == {("ann", 30): 3, ("ann", 31): 1, (None, None): 1}
    assert [(c.cmp_name, c.cmp_bgt) for c in got["ann", 30].campaigns] == [("c0", 10), ("c1", 9), ("c2", 8)]
    assert spark.read.text(out["documents"]).count() == 3
    left = spark.read.parquet(out["quarantine"])
    assert left.columns == rows.columns and sorted(r.cmp_spent for r in left.collect()) == list(range(5, len(users)))
