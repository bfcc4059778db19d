import pytest

from bazaar.plans import sales
from tests.oracle import assert_same

CASES = [
    (sales.retail_mart, sales.RETAIL_MART_SQL),
    (sales.brand_bar_data, sales.BRAND_BAR_DATA_SQL),
    (sales.category_pie_data, sales.CATEGORY_PIE_DATA_SQL),
    (sales.channel_pivot, sales.CHANNEL_PIVOT_SQL),
    (sales.daily_gmv_trend, sales.DAILY_GMV_TREND_SQL),
    (sales.top_goods_per_category, sales.TOP_GOODS_PER_CATEGORY_SQL),
    (sales.sales_cube, sales.SALES_CUBE_SQL),
    (sales.repeat_buyers_months, sales.REPEAT_BUYERS_MONTHS_SQL),
    (sales.order_price_bands, sales.ORDER_PRICE_BANDS_SQL),
    (sales.order_listing_page, sales.ORDER_LISTING_PAGE_SQL),
    (sales.order_sample, sales.ORDER_SAMPLE_SQL),
    (sales.orders_without_lines, sales.ORDERS_WITHOUT_LINES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, fn, sql):
    assert_same(fn(spark, root), root, sql)


def test_composition_shares(spark, root):
    rows = sales.category_composition(spark, root).collect()
    assert rows
    by_root = {}
    for r in rows:
        by_root.setdefault(r["root_cat"], []).append(r)
    for rs in by_root.values():
        assert abs(sum(r["share"] for r in rs) - 1.0) < 1e-9
        assert abs(max(r["cum_share"] for r in rs) - 1.0) < 1e-9
    assert abs(sum({r["root_cat"]: r["root_share"] for r in rows}.values()) - 1.0) < 1e-9


def test_period_compare_grid(spark, root):
    df = sales.category_period_compare(spark, root)
    rows = df.collect()
    roots = {r["root_cat"] for r in rows}
    assert len(rows) == 3 * len(roots)
    assert all(r["prev_gross"] is None for r in rows if r["month"].month == 9)


def test_member_order_history(spark, root):
    rows = sales.member_order_history(spark, root).collect()
    assert rows and all(r["seq"] >= 1 for r in rows)
    firsts = [r for r in rows if r["seq"] == 1]
    assert all(r["prev_gap_days"] is None for r in firsts)
