"""Label histories: gaps, returns and unchanged entries."""

from __future__ import annotations

from datetime import date

from portolan.operators.history import add_edition, arrivals_by_label, no_history

#: Made up.
EDITIONS = [(None, {"1": "A ", "2": "B", "3": "C"}), (date(2020, 1, 1), {"1": "A", "2": "X", "4": "D"}), (date(2020, 7, 1), {"1": "A", "2": "B", "3": "C", "4": "D"})]
EXPECTED = {
    ("1", "A", None, None): 2, ("2", "B", None, date(2019, 12, 31)): 1, ("2", "X", date(2020, 1, 1), date(2020, 6, 30)): 2, ("2", "B", date(2020, 7, 1), None): 1,
    ("3", "C", None, date(2019, 12, 31)): 0, ("3", "C", date(2020, 7, 1), None): 0, ("4", "D", date(2020, 1, 1), None): 0,
}


def test_arrivals_keep_the_label_of_their_day(spark):
    history = no_history(spark)
    for day, labels in EDITIONS:
        history = add_edition(history, spark.createDataFrame(list(labels.items()), "code string, label string"), day)
    days = [(1, date(1999, 1, 1)), (1, date(2020, 1, 1)), (2, date(2019, 12, 31)), (2, date(2020, 1, 1)), (2, date(2020, 6, 30)), (2, date(2020, 7, 1)), (2, None), (None, date(2020, 1, 1)), (3, date(2020, 2, 1))]
    staging = spark.createDataFrame(days, "resident_country_code int, arrival_date date")
    assert {tuple(row)[:4]: row["n"] for row in arrivals_by_label(staging, history).collect()} == EXPECTED
