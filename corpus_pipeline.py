"""Corpus pipeline from raw documents to token ids: toxicity filter, exact and near dedup, source mixing, tokenization.

Every stage takes `(spark, docs, sf_dir)` and processes all rows of `docs`. All but the last return
rows of `docs` with their columns unchanged, including any extra columns. Empty input yields empty output,
and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.corpus import read_corpus
from millrace.llm.exact_dedup import drop_exact_duplicates
from millrace.llm.jaccard import JaccardJoin
from millrace.llm.mixing import mix
from millrace.llm.queries import MIX_CONFIG, fit_toxicity, token_report
from millrace.llm.toxicity import drop_toxic
from millrace.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity >= 0.7. Null text is scored as empty, and duplicate rows get the same result."""
    return drop_toxic(docs, fit_toxicity(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text counts as empty and null ids sort lowest."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates, plus all rows with no words or a null id."""
    return JaccardJoin().keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source mix. Null is treated as its own source."""
    return mix(docs, MIX_CONFIG)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and digests of the ids and decoded text. Null text has no tokens."""
    return token_report(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
