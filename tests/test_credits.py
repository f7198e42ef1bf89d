"""Jobs on earlier credits against their reference SQL, and small cases stated by hand."""

from __future__ import annotations

import pytest
from tests.tables import differences, duck, table_dir

from riskloom.operators import credits as operators
from riskloom.plans import credits


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["delinquency_roll_rates", "previous_credit_outcomes", "history_at_earlier_decisions"])
def test_job_matches_reference_sql(spark, folder, name):
    path = table_dir(folder)
    want = duck(path, getattr(credits, f"{name.upper()}_SQL"))
    assert differences(getattr(credits, name)(spark, path).toPandas(), want) == []


def test_gaps_start_no_move(spark):
    months = spark.createDataFrame([(1, -3, "0"), (1, -2, "1"), (1, -2, "1"), (1, 0, "C")],
                                   "SK_ID_BUREAU long, MONTHS_BALANCE int, STATUS string")
    assert [tuple(r) for r in operators.delinquency_roll_rates(months).collect()] == [("0", "1", 1, 1.0)]


def test_part_payments_settle_one_instalment(spark):
    rows = [(1, 7, 1, -30.0, -31.0, 100.0, 60.0), (1, 7, 1, -30.0, -29.0, 100.0, 40.0), (1, 7, 1, -30.0, -29.0, 100.0, 40.0),
            (1, 7, None, -10.0, None, 50.0, None), (1, 7, None, -5.0, -5.0, 50.0, 50.0)]
    paid = spark.createDataFrame(rows, "SK_ID_PREV long, SK_ID_CURR long, NUM_INSTALMENT_NUMBER int, DAYS_INSTALMENT double, "
                                       "DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double")
    got = sorted((r.due, r.paid, r.late) for r in operators.settled_instalments(paid).collect())
    assert got == [(50.0, 0.0, False), (50.0, 50.0, False), (100.0, 100.0, True)]
