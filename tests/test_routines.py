"""The SQL routines return the numbers of the reports they are named after."""

from __future__ import annotations

from decimal import Decimal

from mercato.plans import reporting
from mercato.plans.inputs import Inputs


def test_every_call_equals_its_report(spark, data_dir):
    root = f"{data_dir}/odd"
    got = [tuple(r) for r in reporting.report_routines(spark, root).collect()]
    want = [("f_get_company_avg_rating", "", "", "avg_rating", reporting.company_avg_rating(spark, root).first()[0]),
            ("sp_get_total_revenue", "", "", "total_revenue", reporting.total_revenue(spark, root).first()[0])]
    want += [("f_get_product_avg_rating", str(r.product_id), "", "avg_rating", r.avg_rating)
             for r in reporting.product_avg_rating(spark, root).collect()]
    want += [("sp_get_orders_by_state", "", r.state or "", "order_count", r.order_count)
             for r in reporting.orders_by_state(spark, root).collect()]
    for r in reporting.running_sales_total(spark, root).collect():
        want.append(("sp_calculate_running_sales_total", "", str(r.order_date), "daily_sales", r.daily_sales))
        want.append(("sp_calculate_running_sales_total", "", str(r.order_date), "running_total_sales", r.running_total_sales))
    dates = [r.order_date for r in Inputs(spark, root).core("orders").where("order_date IS NOT NULL").collect()]
    months = [(d.year, d.month) for d in dates]
    for year, month in set(months):
        want.append(("sp_get_orders_in_month", f"{year}-{month:02}", "", "total_orders", months.count((year, month))))
    for year in {d.year for d in dates}:
        want += [("sp_get_monthly_revenue", str(year), r.month, "monthly_revenue", r.monthly_revenue)
                 for r in reporting.monthly_revenue(spark, root, year).collect()]
    cent = Decimal("0.01")
    want = [(*w[:4], None if w[4] is None else Decimal(w[4]).quantize(cent)) for w in want]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_a_routine_can_be_called_alone(spark, data_dir):
    root = f"{data_dir}/odd"
    every = reporting.report_routines(spark, root)
    year = every.where("routine = 'sp_get_monthly_revenue'").first()
    alone = spark.sql("SELECT monthly_revenue FROM sp_get_monthly_revenue(:year) WHERE month = :month",
                      {"year": int(year.argument), "month": year.label})
    assert alone.collect() == [(year.value,)]
    product = every.where("routine = 'f_get_product_avg_rating' AND value IS NOT NULL").first()
    assert spark.sql(f"SELECT f_get_product_avg_rating({product.argument})").first()[0] == product.value
    assert spark.sql("SELECT f_get_product_avg_rating(-1), sp_get_orders_in_month(1900, 1)").first() == (None, 0)
