import math

import pytest

from scorecraft.functions import parse_event_time
from scorecraft.operators import customer as cust
from tests.helpers import by_key, clean_log, ts

RFM_ROWS = [
    ("ada", "2024-12-30 23:15:00", 1_250.0),
    ("ben", "2024-12-28 06:40:00", 700.0),
    ("ada", "2024-12-12 09:05:00", 3_000.0),
    ("ada", "2024-12-30 23:15:00", 50.0),
    ("ben", "2024-11-30 18:20:00", 450.0),
]


def test_rfm_floors_elapsed_days(spark):
    log = clean_log(spark, RFM_ROWS)
    out = by_key(cust.customer_rfm(log, snapshot=ts("2025-01-02 06:00:00")).collect())
    # 2 days 6:45 h after the last event, and 4 days 23:20 h
    assert {c: (r.Recency, r.Frequency, r.Monetary) for c, r in out.items()} == {"ada": (2, 3, 4_300.0), "ben": (4, 2, 1_150.0)}


def test_rfm_calendar_recency(spark):
    log = clean_log(spark, RFM_ROWS)
    out = by_key(cust.customer_rfm(log, snapshot=ts("2025-01-02 06:00:00"), calendar=True).collect())
    assert out["ada"].Recency == 3 and out["ben"].Recency == 5


def test_recency_after_snapshot_is_negative(spark):
    log = clean_log(spark, [("C1", "2023-01-10 10:00:00", 5.0)])
    out = cust.customer_rfm(log, snapshot=ts("2023-01-10 00:00:00")).first()
    assert out.Recency == -1


def test_default_snapshot_is_latest_event(spark):
    log = clean_log(spark, RFM_ROWS)
    out = by_key(cust.customer_rfm(log).collect())
    assert out["ada"].Recency == 0
    assert out["ben"].Recency == 2


def test_monetary_ignores_non_positive(spark):
    log = clean_log(spark, [("C1", "2023-01-01 10:00:00", -5.0), ("C1", "2023-01-01 11:00:00", 0.0)])
    out = cust.customer_features(log).first()
    assert out.Frequency == 2 and out.Monetary == 0.0 and out.Amount_sum == -5.0


def test_behaviour_matches_hand_computed(spark):
    rows = [
        ("ada", 400.0, 410.0, "tv", "ussd", "2024-12-31 07:30:00"),
        ("ada", -100.0, 100.0, "airtime", "ussd", "2025-01-02 21:00:00"),
        ("ada", 900.0, 900.0, "airtime", "card", "2025-01-06 11:10:00"),
        ("ben", 60.0, 60.0, "ticket", "web", "2025-02-03 05:00:00"),
    ]
    log = clean_log(spark, rows, "CustomerId string, Amount double, Value double, "
                    "ProductCategory string, ChannelId string, TransactionStartTime string")
    out = cust.behaviour_features(log)
    assert len(out.columns) == 17
    ada = by_key(out.collect())["ada"]
    assert (ada.Amount_sum, ada.Value_sum) == (1_200.0, 1_410.0)
    assert (ada.ProductCategory_mode, ada.ChannelId_mode) == ("airtime", "ussd")
    assert (ada.ProductCategory_nunique, ada.TransactionMonth_nunique, ada.TransactionYear_max) == (2, 2, 2025)
    assert ada.TransactionHour_mean == 13.0 and ada.TransactionDay_mean == 13.0
    # hours 7, 21, 11 lie -6, 8, -2 from their mean; amounts 0, -500, 500 from theirs
    assert math.isclose(ada.TransactionHour_std, math.sqrt(104 / 2))
    assert math.isclose(ada.Amount_std, 500.0)


def test_single_row_std_is_null(spark):
    log = clean_log(spark, [("C1", "2023-01-01 10:00:00", 5.0)])
    out = cust.behaviour_features(log).first()
    assert out.Amount_std is None and out.TransactionHour_std is None


@pytest.mark.parametrize("text,expected", [
    ("2023-01-01T10:00:00+03:00", ts("2023-01-01 10:00:00")),
    ("2023-01-01T10:00:00Z", ts("2023-01-01 10:00:00")),
    ("2023-01-01 10:00:00.250", ts("2023-01-01 10:00:00.250")),
    ("2024-02-30 10:00:00", None),
    ("2024-13-45 25:61:00", None),
    ("15/11/2024 10:22", None),
    ("N/A", None),
    ("", None),
    ("2023-01-01  10:00:00", None),
])
def test_event_time_rule(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_event_time("t").alias("p")).first().p
    assert got == expected


def test_point_in_time_uses_only_earlier_events(spark):
    log = clean_log(spark, RFM_ROWS)
    out = cust.point_in_time_rfm(log, [ts("2024-12-12 09:05:00"), ts("2024-12-29 00:00:00")]).collect()
    got = {(r.snapshot, r.CustomerId): (r.Recency, r.Frequency, r.Monetary) for r in out}
    assert got == {
        (ts("2024-12-12 09:05:00"), "ben"): (11, 1, 450.0),
        (ts("2024-12-29 00:00:00"), "ada"): (16, 1, 3_000.0),
        (ts("2024-12-29 00:00:00"), "ben"): (0, 2, 1_150.0),
    }
