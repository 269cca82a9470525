"""Serve a stream of prediction requests by joining it to a stream of new measurements.

Rows can be arbitrarily late, so both sides are deduplicated and stored in a table bucketed by join side and day.
Each batch reads only the days that its rows can match.
"""

from pyspark.sql import DataFrame, SparkSession

from broadloom.cluster import cached
from broadloom.matrix import Features
from broadloom.operators.axes import project
from broadloom.operators.keyed import join_lookup
from broadloom.operators.labels import get_first_positions
from broadloom.operators.prediction import predict_requested_targets
from broadloom.plans.study import PEAK_BLOCK, Study
from broadloom.sources.tables import Output, Table, collect_bucket_ids
from broadloom.streaming.feeds import Pace, build_update_writer

ANSWERS_SCHEMA = (
    "request_id bigint, arrival_id bigint, target_index int, prediction double"
)
# Requests populate gene_id and arrivals populate features. The bucket is 2 * period, plus 1 for arrivals.
SEEN_SCHEMA = "bucket bigint, id bigint, cell_id string, at timestamp_ntz, gene_id string, features array<double>"
IS_ARRIVAL_PREDICATE = "bucket % 2 != 0"


def _prepare_events(
    rows: DataFrame, key: str, time_col: str, side: int, hours: int, *payload_cols: str
) -> DataFrame:
    """Drop rows with a null cell id or timestamp, and bucket the rest by side and period of ``max(hours, 24)`` hours."""
    period_sql = f"({time_col} - TIMESTAMP_NTZ '1970-01-01 00:00:00') DIV INTERVAL {max(hours, 24)} HOURS"
    valid_df = rows.where(f"cell_id IS NOT NULL AND {time_col} IS NOT NULL")
    return valid_df.selectExpr(
        f"2 * ({period_sql}) + {side} AS bucket",
        f"{key} AS id",
        "cell_id",
        f"{time_col} AS at",
        *payload_cols,
    )


def _join_requests_to_arrivals(
    requests_df: DataFrame, arrivals_df: DataFrame, hours: int
) -> DataFrame:
    """Join each request to all arrivals of the same cell measured in the preceding ``hours``, bounds inclusive.

    The join key is the cell and the request's period. Frequently requested cells are detected as hot keys and salted.
    """
    request_buckets_sql = "explode(array(bucket - 1, bucket + 1)) AS bucket"
    lookup_df = arrivals_df.selectExpr(
        "id AS arrival_id",
        "cell_id",
        "at AS measured_at",
        "features",
        request_buckets_sql,
    )
    joined_df = join_lookup(
        requests_df.drop("features"), lookup_df, ["cell_id", "bucket"], "id", "inner"
    )
    in_window_df = joined_df.where(
        f"at - measured_at BETWEEN INTERVAL 0 HOURS AND INTERVAL {hours} HOURS"
    )
    return in_window_df.selectExpr(
        "id AS request_id", "arrival_id", "gene_id", "features"
    )


def _find_new_matches(
    new_df: DataFrame, bucket_ids: set[int], seen_table: Table, hours: int
) -> DataFrame:
    """Return the matches in which at least one side is new. A bucket can only match its two adjacent buckets."""
    history_df = seen_table.read_or_empty(
        SEEN_SCHEMA, {bucket + offset for bucket in bucket_ids for offset in (-1, 1)}
    )
    request_matches_df = _join_requests_to_arrivals(
        new_df.where(f"NOT {IS_ARRIVAL_PREDICATE}"),
        new_df.unionByName(history_df).where(IS_ARRIVAL_PREDICATE),
        hours,
    )
    return request_matches_df.union(
        _join_requests_to_arrivals(
            history_df.where(f"NOT {IS_ARRIVAL_PREDICATE}"),
            new_df.where(IS_ARRIVAL_PREDICATE),
            hours,
        )
    )


def answer_requests(
    spark: SparkSession,
    data_dir: str,
    feed_dir: str,
    out_dir: str,
    *,
    hours: int = 24,
    block_width: int = PEAK_BLOCK,
    pace: Pace = Pace(),
) -> DataFrame:
    """For each request, append one prediction per valid measurement of its cell in the preceding ``hours``.

    Requests and measurements can arrive in any order and with any delay. Redelivered messages are deduplicated.
    """
    out = Output.of(spark, out_dir, "request_answers", "resume")
    study = Study(spark, data_dir, block_width, out)
    answers_table = out.table("answers")
    seen_table = out.table("seen")
    seen_table.check_properties({"hours": hours})
    models, axes = study.models(), study.axes
    genes_df = get_first_positions(
        study.labels("genes", "target_index"), "gene_id", "target_index"
    )
    cells = pace.read_matrix(study, feed_dir, "cell_arrivals").clean()
    arrivals_df = _prepare_events(
        cells.rows, "arrival_id", "measured_at", 1, hours, "indices", "vals"
    )
    requests_df = pace.read(spark, feed_dir, "prediction_requests").where(
        "gene_id IS NOT NULL"
    )
    requests_df = _prepare_events(
        requests_df, "request_id", "requested_at", 0, hours, "gene_id"
    )

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        features_df = project(
            cells.with_rows(rows.where(IS_ARRIVAL_PREDICATE)), axes
        ).rows
        events_df = (
            rows.where(f"NOT {IS_ARRIVAL_PREDICATE}")
            .drop("indices", "vals")
            .unionByName(features_df, allowMissingColumns=True)
        )
        bucket_ids = collect_bucket_ids(rows)
        seen_df = seen_table.read_or_empty(SEEN_SCHEMA, bucket_ids)
        with cached(
            events_df.dropDuplicates(["bucket", "id"]).join(
                seen_df, ["bucket", "id"], "left_anti"
            )
        ) as new_df:
            matches_df = _find_new_matches(new_df, bucket_ids, seen_table, hours)
            matches_df = join_lookup(
                matches_df,
                genes_df,
                "gene_id",
                "request_id",
                "inner",
                study.axis_bytes("genes"),
            )
            predictions_df = predict_requested_targets(
                Features(matches_df.drop("gene_id"), axes.size), models, "request_id"
            )
            # Write the answers first: until the new events are also stored, a replay produces the same matches.
            answers_table.write(predictions_df, number=batch_id, append=True)
            seen_table.write(
                new_df,
                number=batch_id,
                append=True,
                buckets=bucket_ids,
                properties={"hours": hours},
            )

    pace.run(
        out,
        answers=build_update_writer(
            seen_table,
            requests_df.unionByName(arrivals_df, allowMissingColumns=True),
            process_batch,
        ),
    )
    return answers_table.read_or_empty(ANSWERS_SCHEMA)
