"""Proxy labels on a small RFM table with three plain groups."""

from scorecraft.operators import labels

# Two regulars, three occasional customers and two who left long ago; written for this test.
RFM = [("regular_1", 2, 61, 9_400.0), ("regular_2", 4, 58, 8_900.0),
       ("occasional_1", 31, 17, 2_150.0), ("occasional_2", 28, 19, 2_300.0), ("occasional_3", 35, 15, 1_990.0),
       ("gone_1", 118, 1, 40.0), ("gone_2", 110, 2, 65.0)]


def test_riskiest_segment_is_flagged(spark):
    rfm = spark.createDataFrame(RFM, "CustomerId string, Recency long, Frequency long, Monetary double")
    seg = labels.rfm_segments(rfm)
    got = {r.CustomerId: r.is_high_risk for r in labels.proxy_risk_labels(rfm, seg).collect()}
    assert {c for c, risky in got.items() if risky} == {"gone_1", "gone_2"}
    groups = {}
    for r in seg.collect():
        groups.setdefault(r.segment, set()).add(r.CustomerId.partition("_")[0])
    assert sorted(map(sorted, groups.values())) == [["gone"], ["occasional"], ["regular"]]


def test_too_few_customers_is_an_error(spark):
    rfm = spark.createDataFrame(RFM[:2], "CustomerId string, Recency long, Frequency long, Monetary double")
    try:
        labels.rfm_segments(rfm)
    except ValueError as exc:
        assert "at least 3" in str(exc)
    else:
        raise AssertionError("expected an error for two customers")
