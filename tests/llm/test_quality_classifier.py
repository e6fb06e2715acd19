"""Quality scores learned from every document. All texts are made up."""

from pyspark.sql import functions as F

from supplystar.llm.quality_classifier import quality_scores


def test_scores_of_a_large_table_do_not_depend_on_the_ids(spark):
    words = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda i: F.concat(F.lit("word"), F.pmod(F.xxhash64("id", i), F.lit(90)).cast("string")))
    plain = F.translate(F.array_join(words, " "), "0123456789", "abcdefghij")
    noisy = F.concat(F.upper(plain), F.lit(" ### $$$ <<>> "), F.array_join(words, " | "))
    texts = spark.range(25_000).select("id", F.when(F.col("id") % 5 == 0, noisy).otherwise(plain).alias("text"))
    scores = lambda doc_id: quality_scores(texts.select(doc_id.alias("doc_id"), "text")).select("doc_id", "score")
    first, other = scores(F.col("id")), scores(F.col("id") + 1_000_000)
    both = first.join(other.select((F.col("doc_id") - 1_000_000).alias("doc_id"), F.col("score").alias("again")), "doc_id")
    rows, apart = both.agg(F.count("*"), F.max(F.abs(F.col("score") - F.col("again")))).first()
    assert rows == 25_000 and apart < 1e-9
