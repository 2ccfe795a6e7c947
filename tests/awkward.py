"""Generate a small edge-case dataset. All test data, including the corrupted text, is synthetic.

The keys are skewed: one name, one date and one race each account for about a third of the rows.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from trackform import schemas
from trackform.models.model import NODE_TYPES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
NAN, INF = float("nan"), float("inf")
FIRST_ID = 5_000_000_000

DOG_NAMES = [None, "", "NA", "rex", "Rex", " Rex", "Rex\xa0 Two"]
DOG_NAMES += ["Zoé", "Zoe\u0301", "\uffee", "\U0001f415"]
CARD_DOG_NAMES = ["Debut", "REX", "rex two", "ZoÃ©", "ZOÉ", 'A "B", C']
EDGE_CASE_VALUES = {
    "race_date": [
        None,
        " ",
        "TBC",
        "31-Feb-2023",
        "5-JAN-2023\xa0",
        "2023-1-5",
        "0000-01-01",
    ]
    + ["01-Jan-0001", "2023-01-07", "07/08/2022", "9999-12-31", "05-January-2023"],
    "track": [
        None,
        "",
        "nan",
        "north",
        "North ",
        "Süd_Ost",
        "a\rb",
        "a\r\nb",
        "#back\\slash\\",
    ],
    "race_name": [
        None,
        "",
        "Race\xa07 - 12345 (Grade:  )",
        "race 3 99 (Grade : a1",
        "(Grade :)",
    ]
    + ['Race 99999999999 "Cup",\n2023 550 (Grade : a5/6 )']
    + ["Race 007 ٥٢٥ 325 (Grade\t:A1) (Grade:B)"],
    "pos": [None, "", "-", "0", "-0", "-1", "10.", "1.5", "1.0", "1st"]
    + ["8.", "1e1", "3e30", " 2\t"],
    "trap": [None, "vacant", "T3", "trap_03.gif", "99999999999"],
    "prize": [None, "\xa0", "€", "Trophy", "\x801,250", "£ 20", "$1 000"],
    "win_time": [None, "-", "28.95s"],
    "going": [None, "Slow -.30", "-.30Slow", "\xa0+.1\xa0Fast", "1e999 Slow", "2."],
    "wt": [
        None,
        None,
        "-",
        "0",
        "0",
        "685",
        "66,5",
        "68f",
        "6.85e1",
        "nan",
        "inf",
        "-3",
    ],
    "grade": [None, "", " none ", "NaN", " a1", "n/a", "é2"],
    "est_time": [None, "-", "29,41", "29.41d", "NT", " 30 ", ".5e2"],
}


def _make_valid_fields(chance: random.Random) -> dict[str, str]:
    distance = chance.choice([325, 525, 525, 550])
    grade = chance.randint(1, 3)
    return {
        "race_date": f"{chance.randint(1, 28):02d}-{chance.choice(['Jan', 'Feb'])}-2023",
        "track": chance.choice(["North", "South"]),
        "race_name": f"Race {chance.randint(1, 11)} - Cup {distance} (Grade : A{grade})",
        "pos": f"{chance.randint(1, 6)}.",
        "trap": f"Trap {chance.randint(1, 6)}",
        "prize": "€1,250",
        "win_time": "28.95",
        "going": "-.30 Slow",
        "wt": str(chance.randint(120, 140) / 2),
        "grade": f"A{chance.randint(1, 3)}",
        "est_time": f"{distance * 0.055 + chance.random():.2f}",
    }


def _make_result_row(chance: random.Random) -> dict:
    row = {
        name: chance.choice(EDGE_CASE_VALUES[name]) if chance.random() < 0.25 else value
        for name, value in _make_valid_fields(chance).items()
    }
    names = ["Unnamed", f"Dog {chance.randint(1, 20)}", chance.choice(DOG_NAMES)]
    row["greyhound"] = chance.choice(names)
    if chance.random() < 1 / 3:
        row |= {
            "race_date": "15-Jan-2023",
            "track": "North",
            "race_name": "Race 1 - Cup 525",
        }
    if row["greyhound"] in ("Dog 1", "\U0001f415") and chance.random() < 0.85:
        row["wt"] = "-"
    row["loaded_at"] = datetime(2023, 1, 15, 23, 30) + timedelta(
        hours=12 * chance.randint(0, 5)
    )
    return row


def _make_card_row(chance: random.Random) -> dict:
    row = _make_result_row(chance)
    if chance.random() < 0.15:
        row["greyhound"] = chance.choice(CARD_DOG_NAMES)
    return row | {"weight": row["wt"]}


def _make_archived_row(chance: random.Random) -> dict:
    row = {
        name: (
            chance.choice([None, NAN, INF, -INF, -0.0])
            if chance.random() < 0.1
            else chance.randint(0, 16) / 4
        )
        for name in schemas.FEATURE_COLUMNS
    }
    race_date = f"2019-{chance.randint(1, 3):02d}-{chance.randint(1, 9):02d}"
    race_id = chance.choice(
        ["nan_nan_nan", f"{race_date}_North_1", f"{race_date}_Süd_Ost_nan"]
    )
    if chance.random() < 0.03:
        race_id = chance.choice(["2019-02-30_North_1", "", "2019-01-011"])
    est_time = f"{25 + chance.random() * 8:.2f}"
    return row | {
        "race_number": NAN,
        "race_id": race_id,
        "unique_id": chance.choice([None, f"{race_id}_Unnamed", f"{race_id}_Rex"]),
        "clean_position": chance.choice([None, 1, 2, 3, 6]),
        "est_time": (
            chance.choice(EDGE_CASE_VALUES["est_time"])
            if chance.random() < 0.1
            else est_time
        ),
    }


def _make_delivery_row(chance: random.Random) -> dict:
    kind = chance.choice(["results", "results", "card", "Results"])
    columns = ["weight", "extra", *schemas.RESULT_FIELDS]
    columns = chance.sample(columns, chance.choice([3, len(columns), len(columns)]))

    def format_csv_field(value: str | None) -> str:
        value = (value or "").encode("latin-1", "replace").decode("latin-1")
        needs_quotes = any(char in value for char in ',"\r\n') or chance.random() < 0.1
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    lines = [
        [format_csv_field("date" if name == "race_date" else name) for name in columns]
    ]
    for _ in range(chance.choice([0, 5, 30])):
        card = _make_card_row(chance)
        fields = [format_csv_field(card.get(name, "#N/A")) for name in columns]
        lines.append(chance.choice([*[fields] * 7, fields[:2], [*fields, ""], []]))
    text = chance.choice(["\n", "\r\n"]).join(",".join(line) for line in lines)
    truncated = text + '\n1,"cut ""off\nhere'
    text = chance.choice(["", "\n" + text, truncated, *[text, text + "\r\n"] * 3])
    return {
        "kind": kind,
        "file_name": "feed.csv",
        "received_at": datetime(2023, 1, 1),
        "file_bytes": text.encode("latin-1"),
    }


def _tree(chance: random.Random, features: list[str], depth: int) -> list[dict]:
    """Return a random tree's nodes, unordered, with thresholds equal to some feature values."""
    node_ids = iter([0, *chance.sample(range(1, 999), 2 ** (depth + 1))])
    nodes = []

    def build_subtree(remaining_depth: int) -> dict:
        node = {
            "node_no": next(node_ids),
            "is_leaf": remaining_depth == 0 or chance.random() < 0.15,
        }
        if node["is_leaf"]:
            node |= {
                "feature": "leaf",
                "threshold": 0,
                "left_node": -1,
                "right_node": -1,
            }
            node |= {"gain": 0, "cover": chance.randint(1, 50)}
            node |= {"leaf_value": chance.randint(-999, 999) / 1024}
        else:
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(remaining_depth - 1)
            node |= {
                "feature": chance.choice(features),
                "threshold": chance.randint(1, 15) / 4,
            }
            node |= {
                "left_node": left["node_no"],
                "right_node": right["node_no"],
                "leaf_value": 0,
            }
            node |= {"cover": left["cover"] + right["cover"], "gain": chance.random()}
        nodes.append(node)
        return node

    build_subtree(depth)
    return nodes


def write_table(path: Path, rows: list[dict], column_types: dict[str, str]) -> None:
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in column_types.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def _write_models(data_dir: Path, chance: random.Random) -> None:
    """Write three models, two with the same ``saved_at``. Each lists a feature no split uses."""
    models, features, nodes = [], [], []
    for model_id, year in ((9, 2015), (7, 2016), (3, 2016)):
        model_key = {"model_id": model_id}
        metadata = {
            "model_name": f"m/{model_id}",
            "saved_at": datetime(year, 1, 1),
            "base_score": 29,
        }
        models.append(model_key | metadata)
        feature_names = chance.sample(
            [name for name in schemas.FEATURE_COLUMNS if name != "race_number"], 5
        )
        features += [
            model_key
            | {
                "feature_no": i,
                "feature": name,
                "stored_median": chance.choice([None, 2]),
            }
            for i, name in enumerate(feature_names, 1)
        ][::-1]
        for tree_no, depth in ((1, 3), (2, 0), (4, 5), (5, 2), (6, 4)):
            tree = _tree(chance, feature_names[:4], depth)
            nodes += [model_key | node | {"tree_no": tree_no} for node in tree]
    key_schema = {"model_id": "bigint"}
    models_schema = key_schema | {
        "model_name": "string",
        "saved_at": "timestamp_ntz",
        "base_score": "double",
    }
    features_schema = key_schema | {
        "feature_no": "int",
        "feature": "string",
        "stored_median": "double",
    }
    write_table(data_dir / "saved_models.parquet", models, models_schema)
    write_table(data_dir / "model_features.parquet", features, features_schema)
    write_table(data_dir / "model_nodes.parquet", nodes, key_schema | NODE_TYPES)


def write_tables(data_dir: Path, n_rows: int = 900, seed: int = 1) -> str:
    chance = random.Random(seed)

    def make_rows(row_factory, id_column: str, count: int) -> list[dict]:
        return [
            row_factory(chance) | {id_column: FIRST_ID + i}
            for i in chance.sample(range(count), count)
        ]

    def drop_random_rows(rows: list[dict]) -> list[dict]:
        return [row for row in rows if chance.random() > 0.02]

    updates = [
        row
        | {"entry_id": FIRST_ID + chance.choice([3, chance.randrange(n_rows * 5 // 4)])}
        for row in make_rows(_make_result_row, "update_id", n_rows // 30)
    ]
    archive = make_rows(_make_archived_row, "entry_id", n_rows // 2)
    identifiers = [
        row | {"unique_id": "other"} if chance.random() < 0.03 else row
        for row in archive
    ]
    key_schema = {"entry_id": "bigint"}
    identifiers_schema = key_schema | {"unique_id": "string", "race_id": "string"}
    tables = {
        "race_results": (
            make_rows(_make_result_row, "entry_id", n_rows),
            schemas.RESULTS_SCHEMA,
        ),
        "race_cards": (
            make_rows(_make_card_row, "card_id", n_rows // 4),
            schemas.CARDS_SCHEMA,
        ),
        "result_updates": (
            updates + updates[:3],
            {"update_id": "bigint"} | schemas.RESULTS_SCHEMA,
        ),
        "feed_files": (
            make_rows(_make_delivery_row, "file_id", n_rows // 15),
            schemas.DELIVERIES_SCHEMA,
        ),
        "archive_features": (
            drop_random_rows(archive),
            key_schema | dict.fromkeys(schemas.FEATURE_COLUMNS, "double"),
        ),
        "archive_targets": (drop_random_rows(archive), schemas.TARGETS_SCHEMA),
        "archive_identifiers": (drop_random_rows(identifiers), identifiers_schema),
    }
    for name, (table_rows, column_types) in tables.items():
        write_table(data_dir / f"{name}.parquet", table_rows, column_types)
    _write_models(data_dir, chance)
    return str(data_dir)
