"""Compare the post counts of publications with their citation counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    isnotnull,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from groundswell.operators.ranking import with_mean_ranks


def attention_by_year(points: DataFrame, publications: DataFrame) -> DataFrame:
    """Aggregate paper, post and citation counts by publication year.

    ``rank_correlation`` is the Spearman correlation between posts and citations. Publications with a null citation
    count are ranked separately and excluded from it.
    """
    post_counts = points.groupBy("doi").agg(count("*").alias("posts"))
    papers = (
        publications.filter("year IS NOT NULL")
        .join(post_counts, "doi", "left")
        .select("year", zeroifnull("posts").alias("posts"), "citation_count")
        .withColumn("counted", isnotnull("citation_count"))
    )
    ranks = {"posts_rank": col("posts"), "citation_rank": zeroifnull("citation_count")}
    x, y = (when(col("counted"), col(rank)) for rank in ranks)
    # Compare min and max, because floating-point error can give a constant column a non-zero standard deviation.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = when(
        both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )
    return (
        with_mean_ranks(papers, ["year", "counted"], ranks)
        .groupBy("year")
        .agg(
            count("*").alias("papers"),
            count_if(col("posts") > 0).alias("discussed"),
            F.sum("posts").alias("posts"),
            F.sum("citation_count").alias("citations"),
            correlation.alias("rank_correlation"),
        )
    )
