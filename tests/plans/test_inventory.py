import pytest

from millrace.plans.inventory import queries, sql, stock
from millrace.sources.schemas import SHOP_CHANGES
from tests.support.examples import make_change_event
from tests.support.tables import (
    assert_same_rows,
    at,
    by_function_name,
    make_dataframe,
    collect_tuples,
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.stock_change_log, sql.CHANGE_EVENTS),
        (queries.low_stock_alerts, sql.LOW_STOCK_ALERTS),
        (queries.low_stock_episodes, sql.LOW_STOCK_EPISODES),
    ],
    ids=by_function_name,
)
def test_query_matches_reference_sql(spark, inputs, query, statement):
    assert_same_rows(query(spark, inputs.path), inputs.sql(statement))


def test_low_stock_episodes_report_each_end_reason(spark, small_slices):
    after_images = [{"quantity": quantity} for quantity in (49, 3, 20, 50, 10)] + [
        None,
        {"quantity": 0},
        {},
        {"quantity": 7},
    ]
    changes_df = make_dataframe(
        spark,
        SHOP_CHANGES,
        [
            make_change_event(pos, "products", "p", image)
            for pos, image in enumerate(after_images)
        ]
        * 2,
    )
    assert collect_tuples(stock.find_low_stock_episodes(changes_df)) == [
        ("p", 0, at(0), at(3), 3, 3, "restocked"),
        ("p", 4, at(4), at(5), 1, 10, "deleted"),
        ("p", 6, at(6), at(7), 1, 0, "unknown"),
        ("p", 8, at(8), None, 1, 7, "open"),
    ]
