import pytest
from pyspark.errors import AnalysisException

from millrace.llm.cli import main
from millrace.llm.infilling import FillInMiddle
from tests.support.tables import make_dataframe, collect_tuples

# Synthetic crawl data.
ARTICLE = "\n".join(
    " ".join(f"word{line}{position}" for position in range(10)) for line in range(8)
)
CRAWL = [
    (1, "https://www.good.example/a", ARTICLE),
    (2, "https://good.example/b", f"{ARTICLE}\n\n{'read more ' * 8}here"),
    (3, "https://spam.example/", ARTICLE),
    (4, None, None),
    *((n, "https://spam.example/", "buy") for n in range(10, 70)),
]


def test_commands_run_end_to_end_and_host_stats_filter_next_crawl(spark, tmp_path):
    def run_command(command, source, output, *options):
        main(
            [
                command,
                "--input",
                str(tmp_path / source / "documents"),
                "--output",
                str(tmp_path / output),
                *options,
            ]
        )
        return spark.read.parquet(str(tmp_path / output / "documents"))

    for name, rows in (("crawl", CRAWL), ("next", CRAWL[:3])):
        make_dataframe(
            spark, "doc_id long, url string, text string", rows
        ).write.parquet(str(tmp_path / name / "documents"))
    run_command("quality", "crawl", "good", "--url-column", "url")
    run_command("cut-loops", "good", "cut")
    fim_df = run_command("fill-in-middle", "cut", "ready", "--spm-percent", "0")
    restored_df = FillInMiddle().restore(fim_df.withColumnRenamed("text", "output"))
    assert collect_tuples(restored_df, "form", "restored") == [
        ("psm", ARTICLE),
        ("psm", f"{ARTICLE}\n\nread more here"),
    ]

    filtered_df = run_command(
        "quality",
        "next",
        "later",
        "--url-column",
        "url",
        "--earlier",
        str(tmp_path / "good" / "hosts"),
    )
    assert collect_tuples(filtered_df, "doc_id") == [(1,), (2,)]
    with pytest.raises(AnalysisException, match="already exists"):
        run_command("cut-loops", "good", "cut")
