"""Queries that run each corpus operator on a full table with production settings and return a per-row report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    get,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    transform,
)

from millrace.llm.bpe import ByteBpe, encode_documents
from millrace.llm.corpus import read_corpus, table_path
from millrace.llm.exact_dedup import StreamingDeduplicator
from millrace.llm.infilling import FillInMiddle
from millrace.llm.jaccard import JaccardJoin
from millrace.llm.main_text import BlockLabeller, extract_main_text
from millrace.llm.mixing import MixConfig, allocate_copies
from millrace.llm.neighbours import PermutationIndex
from millrace.llm.periodic_runs import PeriodicRuns
from millrace.llm.pii import ENTITY_FORMATS, find_personal_data
from millrace.llm.quality import REPETITIVE, TOO_SHORT, HostQualityFilter
from millrace.llm.sharding import ShardTree, assign_shards
from millrace.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, score_toxicity
from millrace.storage import StoragePath
from millrace.workspace import new_temp_path

VOCABULARY_FILE = "byte_bpe_50k.json"
MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
QUERY_EVERY, NEIGHBOURS = 20, 20


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's format-validated entity counts by kind, a digest of their spans, and all detected spans."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(priority: int) -> Column:
        return size(F.filter("spans", lambda span: span["priority"] == priority)).cast(
            "long"
        )

    format_spans = F.filter(
        "spans", lambda span: span["priority"] < len(ENTITY_FORMATS)
    )
    return find_personal_data(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_spans(priority).alias(f"n_{fmt.kind}")
            for priority, fmt in enumerate(ENTITY_FORMATS)
        ),
        sha2(serialize_spans(format_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run exact deduplication and return the retained id and duplicate group size for each document."""
    temp_dir = new_temp_path(spark, "dedup")
    deduplicator = StreamingDeduplicator(
        spark, table_path(data_dir, "documents"), temp_dir
    ).catch_up()
    StoragePath(spark, temp_dir).delete_on_exit()
    digest = lower(F.hex("sha256")).alias("text_sha256")
    return deduplicator.decisions().select(
        "doc_id", "keep_id", "group_size", "kept", digest
    )


def is_held_out() -> Column:
    """Return whether a document's label is held out from training for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def fit_toxicity(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on `docs` using the corpus labels that are not held out."""
    return ToxicityModel.fit(
        docs, read_corpus(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_corpus(spark, data_dir, "documents")
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, fit_toxicity(docs, data_dir))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector id, excluding self-matches."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.filter(col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its assignment if one shard were added.

    Null text is treated as empty, and long text is not truncated.
    """
    text = coalesce("text", lit(""))
    records = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(records, ShardTree.regular(NUM_SHARDS))
    return sharded.withColumn(
        "grown_shard", ShardTree.regular(NUM_SHARDS + 1).shard_of("doc_id")
    )


def token_report(docs: DataFrame) -> DataFrame:
    """Tokenize and decode `docs`, returning `(doc_id, n_tokens, ids_sha256, decoded_sha256, token_ids)`."""
    return encode_documents(
        docs, ByteBpe.load(VOCABULARY_FILE), decode_again=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return token_report(read_corpus(spark, data_dir, "documents")).drop("token_ids")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate class at a Jaccard threshold of 0.75."""
    return JaccardJoin().classes(read_corpus(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's total and target, and the words it contributes to the mix."""
    allocations = allocate_copies(read_corpus(spark, data_dir, "documents"), MIX_CONFIG)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return allocations.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text and its length in code points."""
    pages = read_corpus(spark, data_dir, "pages")
    extracted = extract_main_text(pages, BlockLabeller.fit(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it is too short or repetitive, and filter results for it and its source."""
    evaluated = HostQualityFilter().judge(
        read_corpus(spark, data_dir, "documents"), host="source"
    )
    base_failed = arrays_overlap(
        "failed_rules", lit([TOO_SHORT.name, REPETITIVE.name])
    ).alias("base_failed")
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    reason_cols = (
        array_join(name, ",").alias(name)
        for name in ("failed_rules", "host_rejected_for")
    )
    return evaluated.select(
        "doc_id", *metric_cols, base_failed, "kept", "host", "host_rate", *reason_cols
    )


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, infilling format, split sizes, and digests of its transformed and restored text."""
    infilling = FillInMiddle()
    return infilling.restore(
        infilling.transform(read_corpus(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2("restored", 256).alias("restored_sha256"),
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Return each row's periodic run count, longest run, and digests of all runs and the collapsed text.

    Ties for the longest run are broken by smallest start, then period. Its columns are null if there are no runs.
    """
    longest = get(
        "runs",
        (array_position("runs.length", array_max("runs.length")) - 1).cast("int"),
    )
    lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return (
        PeriodicRuns()
        .detect(docs.select("doc_id", "text"))
        .withColumn("longest", longest)
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "longest.*",
            expr("1000 * longest.length div longest.period").alias("exponent_milli"),
            sha2(array_join(lines, ""), 256).alias("runs_sha256"),
            sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
