from millrace.llm.quality import TOO_SHORT, HostQualityFilter
from tests.llm.support import DOCUMENT_SCHEMA, generate_text
from tests.support.tables import make_dataframe, collect_tuples


def test_new_crawl_is_filtered_using_historical_host_stats(spark):
    old_rows = [(n, "far too short", "spam") for n in range(40)] + [
        (n, generate_text(n), f"good{n % 4}") for n in range(40, 80)
    ]
    new_rows = [
        (80, generate_text(80), "spam"),
        (81, generate_text(81), "good0"),
        (82, generate_text(82), "unseen"),
        (83, generate_text(83), None),
    ]
    host_filter = HostQualityFilter([TOO_SHORT])
    crawl_df = make_dataframe(spark, DOCUMENT_SCHEMA, new_rows)
    history_df = host_filter.hosts(make_dataframe(spark, DOCUMENT_SCHEMA, old_rows))

    decisions = collect_tuples(
        host_filter.judge(crawl_df, earlier=history_df), "doc_id", "kept"
    )
    assert decisions == [(80, False), (81, True), (82, True), (83, True)]
    columns = ("host", "documents", "failures", "rejected")
    expected_df = host_filter.hosts(
        make_dataframe(spark, DOCUMENT_SCHEMA, old_rows + new_rows)
    )
    assert collect_tuples(
        host_filter.hosts(crawl_df, earlier=history_df), *columns
    ) == collect_tuples(expected_df, *columns)
