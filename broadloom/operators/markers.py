"""Marker columns that distinguish each group of rows, ranked by exact one-vs-rest ROC AUC.

A value's rank difference (``lead``) is the number of rows with a lower value minus the number with a higher one.
Summed over a group, within-group comparisons cancel, leaving concordant minus discordant pairs against the other
rows. All zeros in a column share one rank difference, so only non-zero entries are ranked. They are ranked within
narrow value buckets (``band``) to avoid sorting a whole column in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from broadloom.cluster import materialized, stage_as_parquet
from broadloom.matrix import Matrix
from broadloom.operators.keyed import join_lookup, top_n_per_group

# Order-preserving log-scale bucket ID for a non-zero value, with 64 buckets per power of two.
VALUE_BUCKET_SQL = "int(signum(value) * floor(64 * (log2(abs(value)) + 1100)))"


def _rank_difference_sql(partition_by: str, order_by: str) -> str:
    """Build SQL for the sum of ``n`` over a partition's rows lower in ``order_by``, minus the sum over higher rows."""
    window = f"sum(n) OVER (PARTITION BY {partition_by} ORDER BY {order_by}"
    return f"{window}) - {window} DESC)"


def find_top_markers(matrix: Matrix, group_col: str, count: int) -> DataFrame:
    """Return each group's top ``count`` columns with ``rank``, ``col_index``, ``n_rows``, ``auc`` and two means.

    ``mean_value`` covers the group's rows and ``other_mean`` the rest, including zeros. Tied values count as half,
    and AUC ties go to the lower column index. The result is empty if there are fewer than two groups. The matrix is
    scanned twice.
    """
    spark = matrix.rows.sparkSession
    sizes_df = materialized(
        matrix.rows.groupBy(group_col).agg(expr("count(1) AS n_rows"))
    )
    total_rows = sizes_df.agg(F.sum("n_rows")).first()[0] or 0
    value_counts_df = (
        matrix.entries()
        .groupBy("col_index", "value", group_col)
        .agg(expr("count(1) AS n"))
    )
    value_counts_df = stage_as_parquet(
        value_counts_df.withColumn("band", expr(VALUE_BUCKET_SQL))
    )

    buckets_df = value_counts_df.groupBy("col_index", "band").agg(
        expr("sum(n) AS n"), expr("sum(n * value) AS total")
    )
    buckets_df = materialized(buckets_df)
    zero_offset = (
        f"if(band > 0, 1, -1) * ({total_rows} - sum(n) OVER (PARTITION BY col_index))"
    )
    bucket_diffs_df = buckets_df.selectExpr(
        "col_index",
        "band",
        f"{_rank_difference_sql('col_index', 'band')} + {zero_offset} AS lead",
    )
    rank_diffs_df = value_counts_df.join(
        bucket_diffs_df.hint("merge"), ["col_index", "band"]
    )
    rank_diffs_df = rank_diffs_df.withColumn(
        "lead", expr(f"lead + {_rank_difference_sql('col_index, band', 'value')}")
    )
    agg_exprs = ("sum(n) AS n", "sum(n * lead) AS lead", "sum(n * value) AS total")
    nonzero_df = materialized(
        rank_diffs_df.groupBy(group_col, "col_index").agg(*map(expr, agg_exprs))
    )

    agg_exprs = ("sum(if(band < 0, n, -n)) AS zero_lead", "sum(total) AS whole")
    columns_df = buckets_df.groupBy("col_index").agg(*map(expr, agg_exprs))
    columns_df = (
        spark.range(matrix.width)
        .selectExpr("int(id) AS col_index")
        .join(columns_df, "col_index", "left")
        .fillna(0)
    )
    columns_df = materialized(
        columns_df.selectExpr(
            "*", "row_number() OVER (ORDER BY zero_lead DESC, col_index) AS turn"
        )
    )
    # Columns that are all zero within a group rank in the same order for every group, so only the top few are needed.
    zero_ranks = f"explode(sequence(1, int(least(coalesce(count, 0) + {count}, {matrix.width})))) AS turn"
    zero_df = sizes_df.join(
        nonzero_df.groupBy(group_col).count(), group_col, "left"
    ).selectExpr(group_col, zero_ranks)
    zero_df = join_lookup(
        zero_df,
        columns_df.select("turn", "col_index"),
        "turn",
        group_col,
        "inner",
        24 * matrix.width,
    )
    candidates_df = nonzero_df.unionByName(
        zero_df.drop("turn"), allowMissingColumns=True
    ).fillna(0)
    agg_exprs = (F.sum(name).alias(name) for name in ("n", "lead", "total"))
    candidates_df = candidates_df.groupBy(group_col, "col_index").agg(*agg_exprs)

    candidates_df = join_lookup(
        candidates_df, columns_df, "col_index", group_col, "inner", 40 * matrix.width
    )
    scored_df = candidates_df.join(
        sizes_df.where(f"n_rows < {total_rows}"), group_col
    ).selectExpr(
        "*",
        "lead + (n_rows - n) * zero_lead AS margin",
        f"{total_rows} - n_rows AS others",
    )
    return top_n_per_group(
        scored_df, group_col, "margin DESC, col_index", count
    ).selectExpr(
        *(
            group_col,
            "rank",
            "col_index",
            "n_rows",
            "0.5D + margin / (2D * n_rows * others) AS auc",
        ),
        *("total / n_rows AS mean_value", "(whole - total) / others AS other_mean"),
    )
