"""Tests for malformed CSV and tables without key columns. All input files are synthetic."""

import csv

import pytest

from tests.helpers import read_rows
from trackform.errors import InputError
from trackform.plans import datasets, ingest, updates
from trackform.queries import inputs
from trackform.schemas import FEATURE_COLUMNS
from trackform.settings import ProcessSettings
from trackform.sources.tables import read_table

HEADER = b"date,track,race_name,greyhound,pos,wt,weight,grade,est_time,going\n"
VALID_RECORD = b"5-Jan-2023,North,Race 1 525,Rex,1,60,60,A1,29.1,0\n"
QUOTED_RECORD = VALID_RECORD.replace(b"Race 1 525", b'"Race 1, Cup 525"')
UNCLOSED_QUOTE_RECORD = VALID_RECORD.replace(b"Race", b'"Race')
MALFORMED_CASES = {
    "cut off": ("an unclosed quote", UNCLOSED_QUOTE_RECORD + VALID_RECORD),
    "closed by a later record": (
        "an unclosed quote",
        UNCLOSED_QUOTE_RECORD + VALID_RECORD + QUOTED_RECORD,
    ),
    "stray comma": ("surplus fields", QUOTED_RECORD.replace(b'"', b"")),
    "trailing comma": ("surplus fields", VALID_RECORD.replace(b"\n", b",\n")),
    "bad byte": ("bytes that are not utf-8", VALID_RECORD.replace(b"Rex", b"Zo\xe9")),
}
UTF_8_SETTINGS = ProcessSettings(encoding="utf-8", card_encoding="utf-8")


def write(path, content: bytes) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return str(path)


def write_rows(path, header, rows) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([header, *rows])
    return str(path)


def test_accepts_valid_edge_case_records(spark, tmp_path):
    content = '﻿"a,1",b\r\n\r\n5" tall,"x ""y"",\r\nz"\r\ntrue\r\n,\r\n�,""\r\nlast,"q"'
    df = read_table(
        spark, write(tmp_path / "t.csv", content.encode()), {}, numbered=True
    )
    assert [row[1] for row in sorted(df.collect())] == [
        '5" tall',
        "true",
        None,
        "�",
        "last",
    ]


@pytest.mark.parametrize("encoding", ["utf-8", "ascii"])
def test_ingest_quarantines_undecodable_records(spark, tmp_path, encoding):
    write(
        tmp_path / "in" / "a.csv",
        HEADER + VALID_RECORD + MALFORMED_CASES["bad byte"][1] + VALID_RECORD,
    )
    write(
        tmp_path / "in" / "b.csv", HEADER.replace(b"track", b"tr\xe4ck") + VALID_RECORD
    )
    _, report = ingest.ingest_files(
        spark, str(tmp_path / "in"), str(tmp_path), "results", encoding
    )
    assert report == {"accepted_records": 2, "quarantined_records": 2}
    quarantined = read_rows(str(tmp_path), "raw_results_quarantine")
    assert sorted(
        (row["file_name"], row["record_no"], row["reason"]) for row in quarantined
    ) == [
        ("a.csv", 2, "undecodable_bytes"),
        ("b.csv", 1, "undecodable_bytes"),
    ]


@pytest.mark.parametrize("written_as", ["utf-16-le", "utf-16-be"])
@pytest.mark.parametrize("mark", ["", "\ufeff"])
def test_ingest_quarantines_malformed_utf_16_records(spark, tmp_path, written_as, mark):
    names = ["Øre 😀" * 5000, "Rex\ud83d", "Ü\u0100", "\ude00\ud83dRex", "Rex"]
    text = (
        mark
        + HEADER.decode()
        + "".join(VALID_RECORD.decode().replace("Rex", name) for name in names)
    )
    write(tmp_path / "in" / "a.csv", text.encode(written_as, "surrogatepass")[:-1])
    valid_text = mark + (HEADER + VALID_RECORD).decode().replace("Rex", "\ufffd")
    write(tmp_path / "in" / "b.csv", valid_text.encode(written_as))
    encoding = "utf-16" if mark else written_as
    ingest.ingest_files(spark, str(tmp_path / "in"), str(tmp_path), "results", encoding)
    accepted = read_rows(str(tmp_path), "raw_results")
    assert sorted(row["greyhound"] for row in accepted) == [
        names[0],
        names[2],
        "\ufffd",
    ]
    quarantined = read_rows(str(tmp_path), "raw_results_quarantine")
    assert sorted(
        (row["file_name"], row["record_no"], row["reason"]) for row in quarantined
    ) == [("a.csv", record_no, "undecodable_bytes") for record_no in (2, 4, 5)]


def write_unkeyed_dataset(folder, n_feature_rows, n_runners=50):
    runners = [(f"r{n // 5}_{n}", f"r{n // 5}") for n in range(n_runners)]
    return (
        write_rows(
            folder / "features.csv",
            FEATURE_COLUMNS,
            [[n] * 15 for n in range(n_feature_rows)],
        ),
        write_rows(
            folder / "target.csv",
            ["unique_id", "race_id", "est_time"],
            [(*r, 29) for r in runners],
        ),
        write_rows(folder / "identifiers.csv", ["unique_id", "race_id"], runners),
    )


def test_import_aligns_records_by_position_across_files(spark, tmp_path):
    feature_rows = [(1, "inf"), ("", ""), ("", ""), ("NaN", -2)]
    runners = [("a\nb", "r1"), ("Zoé", "r1"), ("Zoé", "r1"), ("NA", "r2")]
    for name, (start, stop) in {"10": (0, 1), "11": (1, 1), "9": (1, 4)}.items():
        write_rows(
            tmp_path / "X" / f"{name}.csv",
            ["win_rate", "weight_change"],
            feature_rows[start:stop],
        )
    targets_path = write_rows(
        tmp_path / "y.csv", ["race_id", "est_time"], [("x", n) for n in "12-4"]
    )
    identifiers_path = write_rows(
        tmp_path / "ids.csv", ["unique_id", "race_id"], runners
    )
    paths = (str(tmp_path / "X"), targets_path, identifiers_path, str(tmp_path / "out"))
    aligned_df, report = datasets.import_dataset(spark, *paths)
    assert report == {"rows": 4} and sorted(aligned_df.collect()) == [
        (1, "a\nb", "r1", "1", 1.0, float("inf")),
        (2, "Zoé", "r1", "2", None, None),
        (3, "Zoé", "r1", "-", None, None),
        (4, None, "r2", "4", None, -2.0),
    ]
    assert datasets.DatasetFolder(spark, paths[-1]).labelled(["win_rate"]).count() == 3


@pytest.mark.parametrize("job", [updates.merge_updates, updates.refresh_history])
def test_rejects_updates_without_entry_id(spark, awkward_data, tmp_path, job):
    unkeyed_df = spark.read.parquet(inputs.updates_path(awkward_data)).drop("entry_id")
    unkeyed_df.write.parquet(str(tmp_path / "updates"))
    with pytest.raises(InputError, match="updates: entry_id"):
        job(
            spark,
            inputs.results_path(awkward_data),
            str(tmp_path / "updates"),
            str(tmp_path),
        )
