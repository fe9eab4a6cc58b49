"""The output folder layout shared by all decoding jobs.

- ``tables/``: one table per event.
- ``outcomes/``: every log, partitioned by ``status``. ``status=failed`` is the quarantine; it and
  ``status=unknown`` keep the raw data and topics, so those logs can be decoded again later.
- ``reports/``: small human-readable tables.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, struct, when
from pyspark.sql.types import ArrayType, StringType, StructType

from abiloom.common.folders import make_dir
from abiloom.common.staging import cached, run_with_metrics
from abiloom.common.writing import overwrite_writer, save_table
from abiloom.operators.columns import with_envelope
from abiloom.operators.decoding import filter_by_status
from abiloom.schema import ENVELOPE_SCHEMA
from abiloom.sources.event_tables import write_csv_tables

logger = logging.getLogger(__name__)

_OUTCOME_SCHEMA = (
    StructType(list(ENVELOPE_SCHEMA))
    .add("owner", StringType())
    .add("arg_values", ArrayType(StringType()))
    .add("reason", StringType())
    .add("data", StringType())
    .add("topics", ArrayType(StringType()))
    .add("status", StringType())
)
TABLE_VIEWS = ("arg_values", "cells")


class RowCountMismatchError(RuntimeError):
    """Raised when a job's output row count differs from its input row count."""


def store_decoded(
    decoded: DataFrame, out: str, owner: Column, batch_id: int | None = None
) -> int:
    """Write logs decoded with TABLE_VIEWS as outcomes, and as one CSV table per owner and event.

    Existing output is overwritten unless an incremental job passes a ``batch_id``. Returns the
    number of logs written, either to an event table or as undecoded outcomes.
    """
    outcomes = with_envelope(drop_decoded_payloads(decoded)).withColumn("owner", owner)
    table_col = struct("table.name", "table.column_names").alias("table")
    folder = (
        f"{out}/outcomes" if batch_id is None else f"{out}/outcomes/batch={batch_id}"
    )
    with cached(
        outcomes.select(*_OUTCOME_SCHEMA.names, table_col, "cells")
    ) as cached_df:
        _, metrics = run_with_metrics(
            cached_df.drop("table", "cells"),
            lambda df: overwrite_writer(df, ["status"]).parquet(folder),
            set_aside=count_if(col("status") != "decoded"),
        )
        n_decoded = write_csv_tables(
            filter_by_status(cached_df, "decoded"), f"{out}/tables", "owner", batch_id
        )
    return metrics["set_aside"] + n_decoded


def drop_decoded_payloads(decoded: DataFrame) -> DataFrame:
    """Set the raw ``data`` and ``topics`` to null for successfully decoded logs."""
    is_undecoded = col("status") != "decoded"
    return decoded.withColumns(
        {name: when(is_undecoded, col(name)) for name in ("data", "topics")}
    )


def read_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """Read every log that a decoding job wrote to ``out``, with its ``owner`` and ``status``."""
    return spark.read.schema(_OUTCOME_SCHEMA).parquet(
        make_dir(spark, f"{out}/outcomes")
    )


def check_row_counts(n_logs: int, n_stored: int) -> None:
    """Raise unless the stored decoded, unknown and failed logs add up to the input row count."""
    if n_stored != n_logs:
        raise RowCountMismatchError(f"{n_logs} logs went in, but {n_stored} came out")
    logger.info("all %d logs are accounted for", n_logs)


def report(df: DataFrame, out: str, name: str) -> DataFrame:
    """Write a report table to ``reports/{name}`` and return it."""
    logger.info("writing report %s/reports/%s", out, name)
    return save_table(df, f"{out}/reports/{name}")
