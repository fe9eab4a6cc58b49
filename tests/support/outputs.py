"""Helpers for reading output event tables without Spark, as a downstream consumer would."""

import csv
import json
from pathlib import Path

from tests.support import codec, models
from tests.support.world import group_by, place


def flatten_values(value):
    """Flatten a typed cell or its parsed JSON into a list of strings."""
    if isinstance(value, (list, dict)):
        members = value.values() if isinstance(value, dict) else value
        return [leaf for member in members for leaf in flatten_values(member)]
    return [str(value).lower() if isinstance(value, bool) else str(value)]


def get_values_in_column_order(log):
    """Return a decoded log's values with the indexed inputs first."""
    event = log["definition"]
    reordered = event | {
        "inputs": sorted(event["inputs"], key=lambda arg: not arg["indexed"])
    }
    return codec.fit(reordered, log)


def read_csv_tables(output_dir):
    """Read each table's rows with a standard CSV reader, keyed by table directory name."""
    tables = {}
    for part_file in Path(output_dir).rglob("part-*"):
        with part_file.open(newline="", encoding="utf-8") as f:
            tables.setdefault(part_file.relative_to(output_dir).parts[0], []).extend(
                csv.DictReader(f)
            )
    return tables


def assert_csv_tables_match(output_dir, logs):
    logs = [log for log in logs if log["status"] == "decoded"]
    expected = group_by(
        logs, lambda log: (log["name"], log["event"], models.definition_of(log)[2])
    )
    tables = read_csv_tables(output_dir)
    assert len(tables) == len(expected)
    for table, rows in tables.items():
        contract_name, event, _ = table.removeprefix("table=").rsplit("_", 2)
        assert [name.lower() for name in rows[0]][-10:] == models.RESERVED_COLUMNS
        expected_logs = expected[contract_name, event, ",".join(list(rows[0])[:-10])]
        columns = models.get_event_columns(expected_logs[0]["definition"])
        actual = [_get_position_and_values(row, columns) for row in rows]
        assert sorted(actual) == sorted(
            (*place(log), get_values_in_column_order(log)) for log in expected_logs
        )


def _get_position_and_values(row, columns):
    cells = [
        json.loads(row[name]) if abi_type[-1] == "]" else row[name]
        for name, abi_type in columns
    ]
    return int(row["blockNumber"]), int(row["logIndex"]), flatten_values(cells)
