from pyspark.sql.functions import array, col, repeat

from millrace.llm.frames import MAX_BROADCAST_BYTES, broadcast_if_small


def test_skips_broadcast_when_few_rows_exceed_byte_limit(spark):
    small_df = spark.range(40)
    oversized_df = small_df.select(
        array(repeat(col("id").cast("string"), MAX_BROADCAST_BYTES // 40))
    )
    assert broadcast_if_small(small_df) is not small_df
    assert broadcast_if_small(oversized_df) is oversized_df
