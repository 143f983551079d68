"""Order forecasts: what they may learn from, and how they do against a plain guess."""

import datetime as dt

import pytest

from ingot.plans.purchase_forecast import forecast_orders, repeat_purchase_forecast, yearly_orders

SALES = "sls_cust_id long, sls_ord_num string, sls_order_dt date"


def test_orders_are_dated_by_their_earliest_line(spark):
    day = dt.date
    rows = [
        (1, "A", day(2023, 1, 1)), (1, "A", day(2022, 12, 31)), (1, "A", None), (1, "B", day(2022, 5, 1)),
        (2, "A", day(2023, 1, 1)), (2, "C", None), (None, "D", day(2023, 1, 1)), (2, None, day(2023, 1, 1)),
    ]
    got = yearly_orders(spark.createDataFrame(rows, SALES)).collect()
    assert sorted(map(tuple, got)) == [(1, 2022, 2), (2, 2023, 1)]


def test_the_tested_forecast_ignores_later_orders(spark):
    schema = "customer_id long, year int, orders long"
    past = [(c, y, 1 + (c * y) % 4) for c in range(60) for y in range(2018, 2024) if (c + y) % 3]
    some = forecast_orders(spark.createDataFrame([*past, (7, 2024, 1), (99, 2024, 2)], schema), 2025).collect()
    many = forecast_orders(spark.createDataFrame([*past, (7, 2024, 500), (8, 2024, 9), (7, 2025, 70)], schema), 2025).collect()
    expected = lambda rows: {r.customer_id: r.expected_2024 for r in rows if r.customer_id != 99}
    assert expected(some) == pytest.approx(expected(many))
    new = {r.customer_id: r for r in some}[99]
    assert new.expected_2024 is None and new.actual_2024 == 2 and new.expected_2025 > 0
    assert {r.customer_id: r.actual_2024 for r in many}[7] == 500
    assert forecast_orders(spark.createDataFrame([], schema), 2025).count() == 0


def test_about_as_good_as_a_plain_guess_or_better(spark, sf001):
    rows = repeat_purchase_forecast(spark, sf001).collect()
    assert len({r.customer_id for r in rows}) == len(rows)
    assert all(r.expected_2025 >= 0 for r in rows)
    before = yearly_orders(spark.read.parquet(f"{sf001}/crm_sales_details.parquet").selectExpr(
        "sls_cust_id", "sls_ord_num", "try_to_date(cast(sls_order_dt as string), 'yyyyMMdd') AS sls_order_dt"
    )).where("year < 2024").groupBy("customer_id").sum("orders").collect()
    guess = {customer: orders / 5 for customer, orders in before}
    tested = [(r.expected_2024, r.actual_2024, guess[r.customer_id]) for r in rows if r.expected_2024 is not None]
    assert len(tested) == len(guess)
    error = lambda at: sum(abs(t[at] - t[1]) for t in tested)
    assert error(0) <= 1.05 * error(2)
    expected, placed, guessed = map(sum, zip(*tested))
    assert abs(expected - placed) <= abs(guessed - placed) + 0.1 * placed
