"""Label log files incrementally as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from abiloom.common.folders import is_complete, make_dir
from abiloom.common.staging import cached
from abiloom.common.tuning import run_concurrently
from abiloom.common.writing import overwrite_writer
from abiloom.operators.labelling import EventIndex, bind_abi, label_events
from abiloom.schema import EXPORT_SCHEMA, LOG_FIELDS
from abiloom.sources import csv_logs
from abiloom.sources.lines import (
    filter_valid_lines,
    filter_invalid_lines,
    with_line_order,
)
from abiloom.sources.shards import parse_json_lines
from abiloom.streaming.feeds import run_line_batches

_LABELLED_SHARDS_SCHEMA = StructType(
    [
        StructField("export_name", StringType()),
        StructField("file_name", StringType()),
        *EXPORT_SCHEMA,
        StructField("event", StringType()),
    ]
)
LABELLED_CSV_COLUMNS = ("file_name", *LOG_FIELDS, "event")


def label_shards(
    spark: SparkSession,
    source: str,
    registry: DataFrame,
    out: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Label each JSON shard arriving under ``source`` once, and return the ``labelled`` table.

    Invalid lines are written to ``quarantine``.
    """
    index = EventIndex.by_address(registry)

    def handle_batch(lines: DataFrame, batch_id: int) -> None:
        with cached(parse_json_lines(lines.drop("split_start"))) as parsed_df:
            labelled_df = label_events(filter_valid_lines(parsed_df), index)
            run_concurrently(
                lines.sparkSession,
                lambda: overwrite_writer(labelled_df).parquet(
                    f"{out}/labelled/batch={batch_id}"
                ),
                lambda: overwrite_writer(filter_invalid_lines(parsed_df)).parquet(
                    f"{out}/quarantine/batch={batch_id}"
                ),
            )

    run_line_batches(spark, source, handle_batch, out, files_per_batch, every)
    folder = make_dir(spark, f"{out}/labelled")
    return spark.read.schema(_LABELLED_SHARDS_SCHEMA).parquet(folder).drop("batch")


def label_incremental(
    spark: SparkSession,
    source: str,
    registry: DataFrame,
    abi_key: str,
    out: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Label logs of contracts sharing one ABI in micro-batches (stage one for large CSV archives).

    Each batch is appended to the ``labelled`` CSV table, which is returned. Skipped lines are
    listed in ``reports/skipped_lines``.
    """
    index = EventIndex.shared(registry, abi_key)
    folder = make_dir(spark, f"{out}/labelled")

    def append_batch(df: DataFrame, batch_id: int) -> None:
        # Stage two may have read a completed batch already, and would treat a rewrite as new input.
        if not is_complete(spark, f"{folder}/batch={batch_id}"):
            csv_logs.write_csv(overwrite_writer(df), f"{folder}/batch={batch_id}")

    def handle_batch(lines: DataFrame, batch_id: int) -> None:
        with cached(csv_logs.parse_csv_files(with_line_order(lines))) as parsed_df:
            labelled_df = label_events(
                bind_abi(filter_valid_lines(parsed_df), abi_key), index
            )
            output_df = csv_logs.serialize_topics(
                labelled_df.select(*LABELLED_CSV_COLUMNS)
            )
            skipped_df = csv_logs.skipped_lines(parsed_df)
            run_concurrently(
                lines.sparkSession,
                lambda: append_batch(output_df, batch_id),
                lambda: overwrite_writer(skipped_df).parquet(
                    f"{out}/reports/skipped_lines/batch={batch_id}"
                ),
            )

    run_line_batches(spark, source, handle_batch, out, files_per_batch, every)
    stored_df = csv_logs.read_csv_as_strings(
        spark, folder, if_empty=LABELLED_CSV_COLUMNS
    )
    return csv_logs.cast_logs(stored_df).select(*LABELLED_CSV_COLUMNS)
