"""Run a job from the command line: ``python -m abiloom JOB --help`` lists its inputs."""

import argparse
import inspect
import logging
import textwrap
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from abiloom import queries
from abiloom.common.folders import claim_folder
from abiloom.common.writing import save_table
from abiloom.plans import (
    backfills,
    chain,
    chain_tables,
    exports,
    registry_upkeep,
    reorganisations,
    stores,
    watched,
)
from abiloom.session import build_session
from abiloom.sources.abi_files import read_abi_registry
from abiloom.sources.tables import SCHEMAS
from abiloom.streaming import decoding, labelling, matching, totals
from abiloom.streaming.chain import decode_chain_incremental
from abiloom.streaming.feeds import read_parquet_stream


class Job(NamedTuple):
    """A CLI job whose options are the parameters of ``run``.

    Input tables listed in ``streams`` are read as streaming DataFrames.
    """

    run: Callable[..., DataFrame]
    streams: Sequence[str] = ()


def store_query(spark: SparkSession, name: str, data_dir: str, out: str) -> DataFrame:
    """Run a built-in query and write its result as Parquet under the query's name."""
    return save_table(queries.available()[name](spark, data_dir), f"{out}/{name}")


JOBS = {
    "export": Job(exports.export_contracts),
    "store-by-contract": Job(stores.store_by_contract),
    "export-from-store": Job(stores.export_from_store),
    "label": Job(exports.preprocess),
    "decode": Job(exports.decode_all),
    "watched": Job(watched.run_watched),
    "consolidate": Job(exports.consolidate_to_csv),
    "quarantine-lines": Job(exports.quarantine_rejected),
    "label-csv": Job(labelling.label_incremental),
    "decode-csv": Job(decoding.decode_incremental),
    "convert-csv": Job(exports.convert_csv),
    "label-chain": Job(chain.label_chain),
    "decode-chain": Job(chain_tables.decode_chain),
    "retry-undecoded": Job(chain_tables.retry_undecoded),
    "create-store": Job(reorganisations.create_store),
    "reorganise": Job(reorganisations.apply_reorganisation),
    "archive": Job(stores.archive_as_bytes),
    "publish-archive": Job(stores.publish_archive),
    "decode-through-proxies": Job(chain.decode_through_proxies),
    "quarantine-logs": Job(chain.quarantine_failures),
    "merge-shards": Job(backfills.merge_shards),
    "relabel": Job(backfills.relabel),
    "catalogue": Job(registry_upkeep.publish_catalogue),
    "fill-registry": Job(registry_upkeep.fill_cache),
    "edit-registry": Job(registry_upkeep.edit_registry),
    "inherit-abis": Job(registry_upkeep.inherit_abis),
    "import-caches": Job(registry_upkeep.import_cache_files),
    "export-caches": Job(registry_upkeep.export_cache_files),
    "stream-shards": Job(labelling.label_shards),
    "stream-decode": Job(decoding.decode_watched, streams=["logs"]),
    "stream-chain": Job(decode_chain_incremental, streams=["logs", "transactions"]),
    "stream-dedup": Job(matching.store_once, streams=["logs"]),
    "stream-senders": Job(matching.pair_with_senders, streams=["logs", "transactions"]),
    "stream-counts": Job(totals.count_hourly, streams=["logs"]),
    "stream-balances": Job(totals.keep_balances, streams=["logs"]),
    "stream-edits": Job(totals.keep_registry, streams=["edits"]),
    "query": Job(store_query),
}

_TABLES = {
    "logs": "chain_logs",
    "transactions": "chain_transactions",
    "watched": "watched_contracts",
    "slots": "proxy_slots",
    "beacons": "proxy_beacons",
    "responses": "abi_responses",
    "edits": "abi_edits",
    "notices": "block_notices",
    "fork_logs": "fork_logs",
}
_OPTIONS = {
    **{
        name: {"help": f"Parquet with the columns of {table}"}
        for name, table in _TABLES.items()
    },
    "registry": {"help": "a .json cache file, a registry that a job wrote, or Parquet"},
    "source": {"help": "the folder of input files"},
    "store": {"help": "the folder of logs that store-by-contract wrote"},
    "out": {
        "help": "the folder under which the job keeps its tables, reports and progress"
    },
    "name": {
        "choices": sorted(queries.available()),
        "metavar": "NAME",
        "help": "see: queries",
    },
    "data_dir": {"help": "the folder with the input tables, each as TABLE.parquet"},
    "abi_key": {"help": "the registry key of the ABI that serves all contracts"},
    "checksum": {
        "action": "store_true",
        "help": "spell address arguments as EIP-55 does",
    },
    "extra_keys": {"action": "store_true", "help": "keep further JSON keys as columns"},
    "lot_blocks": {
        "type": int,
        "help": "the blocks that a reorganisation rewrites at a time",
    },
    "files_per_batch": {"type": int, "help": "take at most this many files at a time"},
    "every": {"help": 'keep watching at an interval such as "1 minute"'},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job specified in ``argv`` and show the first rows of its result."""
    options = {
        k: value
        for k, value in vars(_build_parser().parse_args(argv)).items()
        if value is not None
    }
    if options["job"] == "queries":
        _describe_queries()
        return
    job = JOBS[options.pop("job")]
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("abiloom").setLevel(logging.INFO)
    spark = spark or build_session()
    # Jobs overwrite their previous output, so the output directory must not hold unrelated data.
    claim_folder(spark, options["out"], marker="_abiloom")
    job_kwargs = {
        name: _resolve_argument(spark, job, name, value)
        for name, value in options.items()
    }
    if "spark" in inspect.signature(job.run).parameters:
        job_kwargs["spark"] = spark
    job.run(**job_kwargs).show(truncate=24)


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        "abiloom", description="Decode smart-contract event logs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        help_text = _get_help_text(job.run)
        subparser = subparsers.add_parser(
            name, help=help_text.splitlines()[0], description=help_text
        )
        for parameter in inspect.signature(job.run).parameters.values():
            if parameter.name != "spark":
                flag = parameter.name.replace("_", "-")
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    f"--{flag}", required=required, **_OPTIONS[parameter.name]
                )
    subparsers.add_parser("queries", help="Describe the ready-made queries.")
    return parser


def _describe_queries() -> None:
    descriptions = [
        f"{name}\n{textwrap.indent(_get_help_text(query), '    ')}"
        for name, query in queries.available().items()
    ]
    print("\n\n".join(descriptions))


def _get_help_text(func: Callable) -> str:
    return inspect.getdoc(func).replace("``", "")


def _resolve_argument(
    spark: SparkSession, job: Job, name: str, value: object
) -> object:
    """Convert a CLI option to a job argument, loading table paths as DataFrames."""
    if name == "registry":
        return read_abi_registry(spark, value)
    if name in job.streams:
        return read_parquet_stream(spark, value, SCHEMAS[_TABLES[name]])
    if name in _TABLES:
        return spark.read.schema(SCHEMAS[_TABLES[name]]).parquet(value)
    return value
