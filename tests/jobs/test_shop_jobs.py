import json
from functools import partial

from millrace.plans.inventory import jobs as inventory_jobs
from millrace.plans.inventory import sql as inventory_sql
from millrace.sources.schemas import SHOP_CHANGES
from millrace.workspace import unique_name
from tests.support.examples import make_change_event
from tests.support.feeds import split_randomly
from tests.support.tables import (
    make_arrow_table,
    assert_same_rows,
    records,
    collect_tuples,
)


def make_review_change(log_pos, review_id, item_id, score=5):
    return make_change_event(
        log_pos,
        "reviews",
        review_id,
        {"review_id": review_id, "item_id": item_id, "rating_score": score},
    )


def make_item_change(log_pos, item_id, category_id, **fields):
    defaults = {
        "item_id": item_id,
        "category_id": category_id,
        "availability_status": "in_stock",
    }
    return make_change_event(log_pos, "items", item_id, defaults | fields)


def make_category_change(log_pos, category_id, name):
    return make_change_event(
        log_pos,
        "categories",
        category_id,
        {"category_id": category_id, "category_name": name},
    )


def test_low_stock_alerts_are_written_to_both_tables_exactly_once(spark, awkward, feed):
    make_job = partial(
        inventory_jobs.LowStockLakeJob, spark, table_name=unique_name("alerts")
    )
    job = feed.replay(
        make_job, shop_changes=split_randomly(awkward.table("shop_changes"))
    )
    for actual in (job.alerts.read(), job.result()):
        assert_same_rows(actual, awkward.sql(inventory_sql.LOW_STOCK_ALERTS))


def test_product_mirror_ignores_stale_out_of_order_changes(spark, awkward, feed):
    batches = split_randomly(awkward.table("shop_changes"))
    job = feed.replay(
        partial(inventory_jobs.ProductMirrorJob, spark), shop_changes=batches
    )
    assert_same_rows(job.result(), awkward.sql(inventory_sql.CURRENT_PRODUCTS))


def test_product_images_are_deduplicated_across_batches(spark, awkward, feed):
    make_job = partial(
        inventory_jobs.ProductImageLakeJob, spark, table_name=unique_name("images")
    )
    job = feed.replay(
        make_job, shop_changes=split_randomly(awkward.table("shop_changes"))
    )
    assert_same_rows(job.result(), awkward.sql(inventory_sql.PRODUCT_IMAGES))


def test_lake_schema_evolves_only_when_images_contain_new_fields(spark, feed):
    table_name = unique_name("images")
    job = inventory_jobs.ProductImageLakeJob(spark, feed.locations, table_name)
    feed.deliver(
        shop_changes=make_arrow_table(
            SHOP_CHANGES, [make_change_event(1, "products", "p", {"quantity": 1})]
        )
    )
    assert collect_tuples(job.catch_up().result(), "quantity", "warehouse") == [
        (1, None)
    ]
    assert "warehouse" not in spark.table(table_name).columns
    feed.deliver(
        shop_changes=make_arrow_table(
            SHOP_CHANGES,
            [make_change_event(2, "products", "p", {"warehouse": "W", "shelf": 7})],
        )
    )
    job.catch_up()
    assert collect_tuples(spark.table(table_name), "log_pos", "warehouse", "shelf") == [
        (1, None, None),
        (2, "W", "7"),
    ]


def test_preserves_all_fields_regardless_of_name_or_field_count(spark, feed):
    edge_case_image = {
        "unitPrice": "1",
        "SKU": "2",
        "sku": "3",
        "n" * 129: "4",
        "a.b c": "5",
        "op": "6",
        "": "7",
        "Quantity": "8",
    }
    images = [
        edge_case_image,
        {f"field_{i}": str(i) for i in range(1001)},
        {"warehouse": "W", "shelf": "9"},
    ]
    job = inventory_jobs.ProductImageLakeJob(
        spark, feed.locations, unique_name("images")
    )
    for log_pos, image in enumerate(images):
        feed.deliver(
            shop_changes=make_arrow_table(
                SHOP_CHANGES, [make_change_event(log_pos, "products", "p", image)]
            )
        )
        job.catch_up()
    assert {"unitPrice", "SKU", "warehouse"} < set(job.lake.by_name().columns)
    for row in records(job.lake.by_name().drop("op")):
        image = images[row.pop("log_pos")]
        other_fields = dict(row.pop("other_fields"))
        assert {
            name: value for name, value in row.items() if value is not None
        } | other_fields == image
