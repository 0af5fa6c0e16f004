"""Commands for cleaning crawl data. Each writes `<output>/documents`, which can be the next command's input."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from millrace.llm.infilling import FillInMiddle
from millrace.llm.periodic_runs import PeriodicRuns
from millrace.llm.quality import HostQualityFilter, extract_domain
from millrace.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Existing output is never overwritten."""
    options = _build_parser().parse_args(argv)
    docs = build_session("millrace corpus").read.parquet(options.input)
    options.run(docs, options).write.parquet(f"{options.output}/documents")


def _filter_by_quality(docs: DataFrame, options: Namespace) -> DataFrame:
    """Filter by document and host quality, and write the results for all hosts to <output>/hosts."""
    quality_filter = HostQualityFilter(max_failing_rate=options.max_failing_rate)
    read_parquet = docs.sparkSession.read.parquet
    host = extract_domain(options.url_column) if options.url_column else "source"
    quality_filter.hosts(
        docs, host, read_parquet(options.earlier) if options.earlier else None
    ).write.parquet(f"{options.output}/hosts")
    return quality_filter.keep_by_verdicts(
        docs, read_parquet(f"{options.output}/hosts"), host
    )


def _collapse_periodic_runs(docs: DataFrame, options: Namespace) -> DataFrame:
    """Collapse consecutive repeats of a word sequence to the first occurrence, leaving other text unchanged."""
    return PeriodicRuns(options.min_words).cut_loops(docs)


def _apply_fill_in_middle(docs: DataFrame, options: Namespace) -> DataFrame:
    """Apply the fill-in-the-middle transform to each text, and add columns for the format and split points."""
    infilling = FillInMiddle(
        options.seed, options.percent, options.spm_percent, options.unit
    )
    return infilling.transform(docs).drop("text").withColumnRenamed("output", "text")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("python -m millrace.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[DataFrame, Namespace], DataFrame]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="Parquet documents with doc_id and text"
        )
        subparser.add_argument("--output", required=True, help="a new folder")
        subparser.set_defaults(run=handler)
        return subparser

    quality = add_command("quality", _filter_by_quality)
    quality.add_argument(
        "--url-column", help="take the host from this column's URL, and not from source"
    )
    quality.add_argument(
        "--earlier",
        help="the hosts that the previous crawl wrote, whose counts are carried on",
    )
    quality.add_argument(
        "--max-failing-rate", type=float, default=HostQualityFilter.max_failing_rate
    )
    add_command("cut-loops", _collapse_periodic_runs).add_argument(
        "--min-words", type=int, default=PeriodicRuns.min_words
    )
    infilling = add_command("fill-in-middle", _apply_fill_in_middle)
    infilling.add_argument("--seed", type=int, default=FillInMiddle.seed)
    infilling.add_argument(
        "--percent",
        type=int,
        default=FillInMiddle.percent,
        help="of texts to rearrange",
    )
    infilling.add_argument(
        "--spm-percent",
        type=int,
        default=FillInMiddle.spm_percent,
        help="of those, suffix first",
    )
    infilling.add_argument(
        "--unit", choices=("line", "character"), default=FillInMiddle.unit
    )
    return parser
