"""Test job edge cases against hand-calculated results on small synthetic datasets."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from starloom.jobs import JOBS
from starloom.model import TABLES
from tests.support import STORED_ROWS, assert_same_rows, make_line, write_test_dataset

EXAMPLES = {}


def example(
    job: str, expected: list[tuple], select: str = "*", where: str = "true", **dataset
) -> None:
    EXAMPLES[job] = (expected, select, where, dataset)


def june_date(day: int) -> date:
    return date(2025, 6, day)


def make_customer_row(customer_id: int, country_id: int | None = 6) -> tuple:
    return (customer_id, None, None, None, None, None, None, country_id)


def make_product_row(
    product_id: int, price: str | None, cost: str | None = "4.00", brand_id: int = 7
) -> tuple:
    return (product_id, "Linen Tee", 2, brand_id, 3, 5, cost, price)


def make_sale_row(
    sale_id: int,
    total: str = "10.00",
    day: date = june_date(1),
    buyer: int = 1,
    campaign: int = 9,
):
    return (sale_id, day, total, buyer, campaign)


example(
    "suggest_cell_repairs",
    [
        (1, "quantity", "0", None, None),
        (1, "total_amount", "ten", None, None),
        (2, "brand", " ", "Norra", "warehouse"),
        (2, "cost_price", "-1", None, None),
        (3, "quantity", "-2", "3", "feed"),
    ],
    feed=[
        make_line(1, 1, quantity="0", total_amount="ten"),
        make_line(2, 2, brand=" ", cost_price="-1"),
        make_line(3, 3, product_id=2, quantity="-2"),
        make_line(3, 3, product_id=2, quantity="3.9"),
    ],
    dim_product=[make_product_row(1, "10.00", cost="-4.00")],
    fact_sale=[make_sale_row(1, "-5.00")],
    fact_sale_item=[(1, 1, 1, 0, "0")],
)
example(
    "ingest_restart_after_stop",
    [
        (stage, table.name, 1, int((stage, table.name) == ("resumed", "dim_customer")))
        for stage in ("stopped", "resumed")
        for table in TABLES
    ],
    feed=[make_line(None, None, first_name="Bea")],
)
example(
    "feed_arrival_curve",
    [("Web", -1, 1, 0.25), ("Web", 0, 2, 0.75), ("Web", 1, 1, 1.0), ("App", 0, 1, 1.0)],
    feed=[
        make_line(1, 1, sale_date="2025-06-17"),
        make_line(2, 2),
        make_line(3, 3, received_at=datetime(2025, 6, 16, 23, 59, 59)),
        make_line(4, 4, received_at=datetime(2025, 6, 17)),
        make_line(5, 5, channel=" App"),
        make_line(6, 6, quantity="0"),
    ],
)
example(
    "sale_id_gaps",
    [(3, 4, june_date(16), None), (6, 6, None, june_date(9))],
    feed=[
        make_line(2, 2),
        make_line(3, 5, sale_date="soon"),
        make_line(4, 7),
        make_line(5, None),
    ],
    fact_sale=[make_sale_row(1), make_sale_row(7, day=june_date(9))],
)
example(
    "customer_detail_history",
    [
        (1, "Aland", june_date(10), june_date(13), 2),
        (2, None, june_date(13), june_date(16), 1),
    ]
    + [(3, "Aland", june_date(16), None, 1)],
    "version_no, country, valid_from, valid_to, days_seen",
    feed=[
        make_line(1, 1),
        make_line(2, 2, sale_date="2025-06-10"),
        make_line(3, 3, sale_date="2025-06-12", country="Borea"),
        make_line(4, 4, sale_date="2025-06-12"),
        make_line(5, 5, sale_date="2025-06-13", country="NA"),
    ],
)
example(
    "product_price_history",
    [
        (1, 1, 4, 10, june_date(10), june_date(12), 1),
        (1, 2, 4, 0, june_date(12), june_date(16), 1),
    ]
    + [(1, 3, 4, 10, june_date(16), None, 1)],
    feed=[
        make_line(1, 1, original_price="9.995"),
        make_line(2, 2, sale_date="2025-06-10"),
        make_line(3, 3, sale_date="2025-06-12", original_price=None),
    ],
)
example(
    "warehouse_dictionary",
    [
        ("customer_id", "bigint", 2, 0, "1", str(2**31), False),
        ("email", "string", 2, 1, "1@shop.example", "1@shop.example", None),
        ("country_id", "bigint", 2, 1, "6", "6", True),
    ],
    "* EXCEPT (table_name, constraints)",
    "table_name = 'dim_customer' AND column_name IN ('customer_id', 'email', 'country_id')",
    dim_customer=[*STORED_ROWS["dim_customer"], make_customer_row(2**31, None)],
)
example(
    "lookup_member_usage",
    [(7, "Norra", 1, 0, False), (8, "norra", 0, 2, False), (9, "Retired", 0, 0, True)],
    "* EXCEPT (dimension)",
    "dimension = 'brand'",
    feed=[make_line(2, 2, brand=" norra")] * 2
    + [make_line(3, 3, brand="Retired", quantity="0")],
    dim_brand=[(7, "Norra"), (8, "norra"), (9, "Retired")],
)
example(
    "reconcile_sale_totals",
    [
        (1, 2, 0, 15, Decimal("0.01"), "match"),
        (2, 1, 0, 10, Decimal("0.02"), "over"),
        (3, 1, 0, 10, Decimal("-0.02"), "under"),
        (4, 3, 2, 10, 0, "unpriced"),
        (5, 0, 0, 0, 10, "no_items"),
    ],
    "* EXCEPT (total_amount)",
    dim_product=[make_product_row(1, "10.00"), make_product_row(2, None)],
    fact_sale=[
        make_sale_row(1, "15.01"),
        make_sale_row(2, "10.02"),
        make_sale_row(3, "9.98"),
        make_sale_row(4),
        make_sale_row(5),
    ],
    fact_sale_item=[(n, n, 1, 1, "0") for n in (1, 2, 3, 4, 99)]
    + [(5, 1, 1, 1, "0.5"), (6, 4, 2, 1, "0"), (7, 4, 77, 1, "0")],
)
example(
    "reconcile_feed_with_warehouse",
    [(june_date(1), 0, 0, 0, 0, 1, 0, 10), (june_date(16), 1, 1, 1, 1, 1, 40, 31)],
    feed=[
        *(make_line(n, n) for n in (1, 2, 3, 4)),
        make_line(5, 5, customer_id=None),
        make_line(6, 5),
    ],
    fact_sale=[
        make_sale_row(1),
        make_sale_row(2, day=june_date(16)),
        make_sale_row(3, "11.00", june_date(16)),
        make_sale_row(5, day=june_date(16)),
    ],
)
example(
    "revenue_restatement",
    [
        (date(2025, 5, 1), "Tops", 1, 1, 8, 10, 2),
        (june_date(1), "Tops", 1, 0, 10, 10, 0),
    ],
    feed=[
        make_line(1, 1),
        make_line(1, 1, sale_date="2025-05-30", quantity="5"),
        make_line(2, 2, sale_date="2025-05-31", original_price="8", category="Shirts"),
    ],
)
example(
    "rollup_daily_channel",
    [
        ("channel", june_date(1), "Web", 3, 4, 2, 1, 30, 20, 20),
        ("day", june_date(1), None, 3, 4, 2, 1, 30, 20, 20),
        ("channel", june_date(2), "Web", 1, 1, 1, 1, 10, 10, 10),
        ("day", june_date(2), None, 1, 1, 1, 1, 10, 10, 10),
        ("all", None, None, 4, 5, 3, 1, 40, 30, 30),
    ],
    dim_product=[make_product_row(1, "10.00"), make_product_row(2, None)],
    fact_sale=[
        make_sale_row(1),
        make_sale_row(2),
        make_sale_row(3, day=june_date(2)),
        make_sale_row(4),
    ],
    fact_sale_item=[
        (1, 1, 1, 2, "0.5"),
        (2, 2, 1, 1, "0"),
        (3, 3, 1, 1, "0"),
        (4, 1, 2, 1, "0"),
    ],
)
example(
    "rollup_category_brand",
    [
        (*group_keys, 2, 3, 2, 46, 4, 8, 0.5)
        for group_keys in (
            ("brand", "Tops", "Norra"),
            ("category", "Tops", None),
            ("all", None, None),
        )
    ],
    dim_product=[make_product_row(1, "10.00"), make_product_row(2, "30.00", cost=None)],
    fact_sale_item=[(1, 1, 1, 2, "0.2"), (2, 1, 2, 1, "0")],
)
example(
    "campaign_performance",
    [
        (9, "Spring", "Web", 2, 2, 1, june_date(1), june_date(3), 30, 15.0, 0.75),
        (10, "Summer", "Web", 1, 1, 1, june_date(1), june_date(1), 10, 10.0, 0.25),
        (11, "Lost", None, 0, 0, 0, None, None, 0, None, None),
    ],
    dim_campaign=[(9, 4, "Spring"), (10, 4, "Summer"), (11, 77, "Lost")],
    fact_sale=[
        make_sale_row(1, campaign=10),
        make_sale_row(2, "35.00"),
        make_sale_row(3, "-5.00", june_date(3), buyer=50),
    ],
)
example(
    "product_abc_classes",
    [(1, 1, 80, 1, 0.8, "A"), (2, 1, 10, 2, 0.9, "B"), (3, 1, 5, 3, 0.95, "B")]
    + [(4, 1, 5, 4, 1.0, "C"), (5, 1, 0, None, None, "D")],
    dim_product=[
        make_product_row(n, price)
        for n, price in enumerate(["80", "10", "5", "5", None], 1)
    ],
    fact_sale_item=[(n, 77, n, 1, "0") for n in range(1, 6)],
)
example(
    "revenue_trend",
    [
        (june_date(1), 0, 0, 10, 10, 0, None),
        (june_date(7), 0, 0, 0, 10, 0, 0.0),
        (june_date(8), 1, 30, 30, 40, 30, 3.0),
    ],
    "* EXCEPT (channel_name)",
    "day(sale_date) IN (1, 7, 8, 9)",
    fact_sale=[
        make_sale_row(1, day=date(2025, 5, 31)),
        make_sale_row(2, "30.00", june_date(8)),
    ],
)
example(
    "monthly_customer_flow",
    [(4, "new", 2, 2, 20), (5, "retained", 1, 1, 10), (5, "lapsed", 1, 0, 0)]
    + [(6, "returned", 1, 1, 10), (6, "lapsed", 1, 0, 0)],
    "month(sale_month), * EXCEPT (sale_month)",
    fact_sale=[
        make_sale_row(n, day=date(2025, month, 9), buyer=customer_id)
        for n, (customer_id, month) in enumerate([(1, 4), (1, 5), (2, 4), (2, 6)])
    ],
)
example(
    "customer_rfm",
    [(1, 0, 2, 5, 4, 4, 1), (2, 8, 1, 10, 1, 1, 2), (3, 8, 1, 10, 1, 1, 2)],
    fact_sale=[
        make_sale_row(1),
        make_sale_row(2, "-5.00", june_date(9)),
        make_sale_row(3, buyer=2),
        make_sale_row(4, buyer=3),
    ],
)
example(
    "star_excluded_rows",
    [
        (2, 2, "no_customer", 10),
        (3, 3, "no_country", None),
        (1, 4, "no_product", None),
        (1, 5, "no_product_lookup", 7),
        (4, 6, "no_campaign", 10),
        (77, 7, "no_sale", 10),
        (5, None, "no_items", None),
    ],
    dim_customer=[make_customer_row(1), make_customer_row(2, None)],
    dim_product=[
        make_product_row(1, "10.00"),
        make_product_row(2, "7.00", brand_id=77),
    ],
    fact_sale=[
        make_sale_row(1),
        make_sale_row(2, buyer=77),
        make_sale_row(3, buyer=2),
        make_sale_row(4, campaign=77),
        make_sale_row(5),
    ],
    fact_sale_item=[
        (n, *foreign_keys, 1, "0")
        for n, foreign_keys in enumerate(
            [(1, 1), (2, 1), (3, 77), (1, 77), (1, 2), (4, 1), (77, 1)], 1
        )
    ],
)
example(
    "discount_depth_margin",
    [
        ("none", 1, 1, 0, 10, 0, 6, 0.25),
        ("light", 1, 1, 0, 9, 1, 5, 0.25),
        ("clearance", 2, 2, 1, 7, 13, -1, 0.5),
    ],
    "* EXCEPT (category_name)",
    fact_sale_item=[
        (n, 1, 1, 1, discount) for n, discount in enumerate(["0", "0.1", "0.6", "0.7"])
    ],
)
example(
    "top_products_by_country",
    [(1, 12, 2, 1, 20), *((rank, rank - 1, 1, 1, 10) for rank in range(2, 11))],
    "place, product_id, units, sales, net",
    dim_product=[make_product_row(n, "10.00") for n in range(1, 13)],
    fact_sale_item=[(n, 1, min(n, 12), 1, "0") for n in range(1, 14)],
)
example(
    "keep_first_losses",
    [
        ("sale", 3, 2, june_date(16), 1, "customer_id,channel"),
        ("item", 3, 2, june_date(16), 1, "quantity"),
    ],
    feed=[
        make_line(2, 2),
        make_line(2, 2, quantity="1.5", total_amount="1e1"),
        make_line(2, 2, quantity="2", customer_id=None, channel="App"),
        make_line(2, 2, quantity="3", sale_date="2025-06-17"),
    ],
)
example(
    "check_orphan_items",
    [(june_date(16), 2, 2, 1, 1, 1, True), (june_date(16), 3, 2, 1, 2, 1, True)],
    feed=[
        make_line(2, 2, customer_id=None),
        make_line(3, 2),
        make_line(4, 1, customer_id=None),
        make_line(5, 3, customer_id=None, product_id=None),
    ],
)
example(
    "discover_dependencies",
    [("email", 20, 1, "near"), ("color", 20, 2, "none"), ("size", 20, 0, "exact")],
    "* EXCEPT (determinant)",
    "determinant = 'sale_id' AND dependent IN ('email', 'color', 'size')",
    feed=[make_line(1, 1)] * 17
    + [
        make_line(2, 1, email=None, color="red"),
        make_line(3, 1, color="Blue"),
        make_line(4, 2),
        make_line(5, None),
    ],
)
example(
    "profile_correlations",
    [("quantity", 4, 11.5 / (2.75 * 57) ** 0.5, 1.0), ("cost_price", 4, None, None)],
    "column_a, n, pearson, spearman",
    "column_b = 'total_amount' AND column_a IN ('quantity', 'cost_price')",
    feed=[
        make_line(1, 1, quantity=quantity, total_amount=total)
        for quantity, total in ["11", "11", "22"]
    ]
    + [make_line(1, 1, quantity="3", total_amount="10")],
)


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    """Yield futures for the selected jobs, run concurrently as no single job uses all cores."""

    def run_job(job: str, dataset_dir) -> list:
        _, select, where, dataset = EXAMPLES[job]
        result_df = JOBS[job](spark, write_test_dataset(dataset_dir, **dataset))
        return spark.sql(
            f"SELECT {select} FROM {{rows}} WHERE {where}", rows=result_df
        ).collect()

    test_items = (
        item for item in request.session.items if item.module is request.module
    )
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        job: pool.submit(run_job, job, tmp_path_factory.mktemp(job))
        for job in (item.callspec.params["job"] for item in test_items)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(results, job):
    assert_same_rows(results[job].result(), EXAMPLES[job][0])
