"""Small test tables covering edge cases. All data, including the malformed lines, is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clickloom.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
ROBOT, HUGE_ID = 7, 2**53 + 1
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "array<float>": pa.list_(pa.float32()),
}


def write(data_dir, tables):
    """Write each list of tuples as a Parquet table in the data directory and return the directory path."""
    for name, rows in tables.items():
        fields = [field.split() for field in SCHEMAS[name].split(",")]
        schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, Path(data_dir, f"{name}.parquet"))
    return str(data_dir)


def edge_case_rows():
    rng = random.Random(1)
    return {
        "click_log": _click_rows(rng),
        "ad_catalog": _ad_rows(),
        "user_labels": _label_rows(rng),
        "user_features": _feature_rows(rng),
        "token_vectors": _token_vector_rows(rng),
        "model_runs": _model_run_rows(),
        "model_exports": _export_rows(rng),
        "model_scores": _score_rows(rng),
        "click_lines": _click_line_rows(),
        "stage_lines": _stage_line_rows(),
    }


def learnable_rows(n_users=1_300):
    """Return the edge-case rows plus enough users to train and evaluate a model.

    The added users' clicks and features are correlated with their labels.
    """
    rng, tables = random.Random(2), edge_case_rows()

    def make_correlated_vector(age, gender):
        return [
            rng.gauss(0, 0.25) + (dim % 12 in (age - 1, 9 + gender)) / 2
            for dim in range(64)
        ]

    audiences = [(age, gender) for age in range(1, 11) for gender in (1, 2)]
    creatives = dict(enumerate(audiences * 3, 1_000))
    for creative, (age, gender) in creatives.items():
        ad = (creative, creative, str(gender), 10 + age, 200 + age, "1")
        tables["ad_catalog"] += [("train", *ad), ("test", *ad)]
        tables["token_vectors"].append(
            (
                f"creative_id_{creative}",
                "creative_id",
                make_correlated_vector(age, gender),
            )
        )
    for user in range(10_000, 10_000 + n_users):
        cohort, labels = "test" if user % 8 == 0 else "train", rng.choice(audiences)
        click_weights = [
            30 if audience == labels else 1 for audience in creatives.values()
        ]
        clicked = rng.choices(list(creatives), click_weights, k=rng.randint(1, 12))
        tables["click_log"] += [
            (cohort, rng.randint(1, 91), user, creative, 1) for creative in clicked
        ]
        tables["user_features"].append((user, cohort, make_correlated_vector(*labels)))
        if cohort == "train":
            tables["user_labels"].append((user, *labels))
    return tables


def _random_vector(rng, width=64):
    return [round(rng.uniform(-1, 1), 4) for _ in range(width)]


def _click_rows(rng):
    def random_clicks(cohort, user, count):
        click_times = [None, 1, 1, 1, 2, 3, 400]
        return [
            (
                cohort,
                rng.randint(1, 6),
                user,
                rng.randint(1, 14),
                rng.choice(click_times),
            )
            for _ in range(count)
        ]

    rows = random_clicks("train", ROBOT, 200) + [("train", 3, ROBOT, 2, 1)] * 180
    for user, count in enumerate([1, 2, 11, 12, 13, 45], 1):
        rows += [("train", 1 + i % 5, user, 1 + i % 10, 1) for i in range(count)]
    rows += (
        random_clicks("train", 8, 60)
        + random_clicks("test", 1, 9)
        + random_clicks("test", 100, 50)
        + random_clicks("test", HUGE_ID, 5)
    )
    return [
        *rows,
        ("train", 1, 9, 999, 1),
        ("test", 91, 101, 999, None),
        ("test", 2, 102, 20, 0),
    ]


def _ad_rows():
    products = [
        "\\N",
        None,
        "0",
        "007",
        "7",
        " 7",
        "7\n",
        "-7",
        "٧",
        "1234567890123456789",
        "123456789012345678",
        "",
    ]
    train = [
        ("train", n, 10 + n // 2, products[n - 1], n % 4, 100 + n % 3, products[-n])
        for n in range(1, 13)
    ]
    test = [
        ("test", n, 10 + n // 3, products[n % 12], n % 5, 100 + n % 4, str(n % 2))
        for n in range(5, 21)
    ]
    return train + test


def _label_rows(rng):
    edge_cases = [
        (1, 3, 1),
        (2, 0, 2),
        (3, 11, None),
        (4, None, 0),
        (5, 10, 3),
        (100, 2, 2),
    ]
    return edge_cases + [
        (user, rng.randint(1, 10), rng.randint(1, 2)) for user in range(6, 33)
    ]


def _feature_rows(rng):
    extremes = [
        0.03125,
        0.09375,
        -0.00004,
        0.00005,
        1e-30,
        16777216.0,
        1e15,
        -1e20,
        3.4e38,
        123456.789,
    ]
    vectors = [
        None,
        [],
        _random_vector(rng, 63),
        _random_vector(rng, 65),
        [NAN, INF, -INF, None] * 16,
        extremes + [0.0] * 54,
    ]
    vectors += [_random_vector(rng) for _ in range(34)]
    return [
        (user, "train" if user <= 30 else "test", vector)
        for user, vector in enumerate(vectors, 1)
    ]


def _token_vector_rows(rng):
    creatives = {n: _random_vector(rng) for n in (1, 2, 3, 9, 10, 777, "07")} | {
        4: None,
        5: [0.5],
        6: [NAN] * 64,
    }
    return [
        *[
            (f"creative_id_{n}", "creative_id", vector)
            for n, vector in creatives.items()
        ],
        ("UNK", "creative_id", _random_vector(rng)),
        ("creative_id_8", "advertiser_id", _random_vector(rng)),
        ("advertiser_id_100", "advertiser_id", _random_vector(rng)),
        ("UNK", "advertiser_id", [None] * 64),
        ("product_id_0", "product_id", _random_vector(rng)),
    ]


def _model_run_rows():
    return [
        (
            "rnn2_age_0101",
            "rnn2",
            "age",
            "0101",
            0,
            '{"learning_rate":5e-05,"hidden_layers":[4,2],"note":"a\\nü"}',
        ),
        (
            "b_age",
            "mlp",
            "age",
            "007",
            5,
            '{"learning_rate": "0.1", "hidden_layers": [1, "2"], "note": 3}',
        ),
        (
            "a_age",
            "mlp",
            "age",
            "",
            5,
            '{\n "learning_rate": 1,\n "hidden_layers": [],\n "note": ""\n}\n',
        ),
        (
            "Z_age",
            "mlp",
            "age",
            "1",
            9,
            '{"inner": {"learning_rate": 1, "note": "x"}, "hidden_layers": [1.5]}',
        ),
        ("spare_age", "mlp", "age", "2", None, '{"learning_rate": 0.1, "note": "cut'),
        ("silent_age", "mlp", "age", "3", 7, '{"note": "one"} {"note": "two"}'),
        ("rnn2_gender_0202", "rnn2", "gender", "0202", 1, '[{"note": "in a list"}]'),
        (
            "a_gender",
            "rnn",
            "gender",
            "4",
            0,
            '{"hidden_layers": [1, null], "note": null, "Note": "x"}',
        ),
        ("b_gender", "rnn", "gender", "5", 2, None),
    ]


def _export_rows(rng):
    rows = []
    for name in [run[0] for run in _model_run_rows() if run[0] != "silent_age"] + [
        "unregistered_age"
    ]:
        labels = (
            [1, 2, None]
            if "gender" in name
            else [3, 3, 7, 7, None, 10 if name == "rnn2_age_0101" else 11, 1]
        )
        rows += [
            (user, name, rng.choice(labels))
            for user in [1, *range(100, 132)]
            if rng.random() < 0.85
        ]
    return rows + rng.sample(rows, 30) + [(200, "spare_age", 0)] * 150


def _score_rows(rng):
    rows = []
    for name in (
        "rnn2_age_0101",
        "a_age",
        "b_age",
        "spare_age",
        "a_gender",
        "b_gender",
        "unregistered_age",
    ):
        width = 2 if "gender" in name else 10
        edge_cases = [
            None,
            [1.0],
            [NAN] * width,
            [0.0] * width,
            [-4000.0] * (width - 1) + [5000.0],
            [None] * width,
        ]
        for epoch in (1, 2):
            for user in range(1, 37):
                logits = (
                    rng.choice(edge_cases)
                    if rng.random() < 0.15
                    else _random_vector(rng, width)
                )
                groups = rng.choice(
                    [
                        None,
                        [1.0],
                        [3000.0, 0.0, 0.0, 0.0, -3000.0],
                        _random_vector(rng, 5),
                        _random_vector(rng, 5),
                    ]
                )
                rows.append((user, name, epoch, f"va_{1 + user % 2}", logits, groups))
    invalid_or_unlabelled_epochs = [
        (6, "a_age", 3, "va_1", None, None),
        (99, "b_age", 4, "va_2", [1.0] * 10, None),
    ]
    return rows + rng.sample(rows, 40) + invalid_or_unlabelled_epochs


def _click_line_rows():
    files = {
        "raw/train/a.csv": [
            "time,user_id,creative_id,click_times\r",
            "92,1,5,1\r",
            "92,1,5,1",
            "0,8,1,\\N",
            "92,500,5,1\r\r",
            "",
            "time,user_id,creative_id,click_times",
            "92,1,5",
            "92,1,5,1,",
            "92;1;5;1",
            "92, 1,5,1",
            "92.0,1,5,1",
            "1234567890,1,5,1",
            "\\N,1,5,1",
            "92,١,5,1",
            "092,123456789012345678,5,999999999",
        ],
        "raw/test/b.csv": [
            "click_times,creative_id,user_id,time",
            *[f"2,{n % 7},100,{n % 3}" for n in range(60)],
        ],
        "raw/test/no_header.csv": ["92,1,5,1", "93,1,5,1"],
        "raw/test/twice.csv": ["time,time,user_id,creative_id,click_times", "92,1,5,1"],
        "raw/test/only_header.csv": ["time,user_id,creative_id,click_times"],
    }
    rows = [
        (name, line_no, name.split("/")[1], line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return rows + rows[:4]


def _stage_line_rows():
    numbers = " ".join(["0.5", "-1", "3e-05", "2E+2"] * 16)
    flags = "0 0 1 0 0 0 0 0 1 0"
    indexes = " ".join(map(str, range(47)))
    files = {
        ("sequence", "creative_id", "a"): [
            "user_1 c_1:1:1 c_2:2:\\N",
            "user_2 " + " ".join(f"c_{n % 3}:{n}:1" for n in range(20_000)),
            "user_1 c_2:5:1",
            "user_3 c_1:1:1",
            *[
                "",
                "user_4",
                "user_4 ",
                "user_4  c_1:1:1",
                "User_4 c_1:1:1",
                "user_4 c_1:1",
                "user_4 c_1:1:1\r",
            ],
            "user_005 é\t:001:1",
        ],
        ("sequence", "creative_id", "b"): ["user_1 c_1:9:9 other:1:1", "user_2 broken"],
        ("sequence", "advertiser_id", "a"): [
            "user_1 c_1:1:1",
            "user_2 a:1:1",
            "user_3 a:1:1",
        ],
        ("sequence", "product_id", "a"): ["user_1 p:1:1", "user_2 p:1:1 P:1:1"],
        ("word_map", "creative_id", "a"): [
            "<Dummy>\t0",
            "c_1\t3",
            "c_2 4",
            "c_0\t5",
            "c_1\t6",
            "\t7",
            "c_0\t8\t9",
        ],
        ("word_map", "product_id", "a"): ["p\t3", "P\t4\r"],
        ("corpus", "creative_id", "a"): ["a  b\ta\r", "", " ", "A a\x0ba b", "a b"],
        ("corpus", "creative_id", "b"): ["a b"],
        ("vectors", "creative_id", "good"): [
            "2 64",
            f"a {numbers} ",
            f"\ta\t{numbers}\r",
            f"UNK {numbers}",
        ],
        ("vectors", "creative_id", "bad"): [
            *["", f"a {numbers}", "", "b 1 2"],
            f"c nan {numbers[4:]}",
            f"d .5 {numbers[4:]}",
        ],
        ("vectors", "creative_id", "header"): ["0 64"],
        ("sample", "mlp", "a"): [
            f"  1  {numbers} {flags} ",
            f"2 {numbers} {' '.join(['0.0'] * 10)}",
            *[
                "",
                f"x {numbers} {flags}",
                f"3 {numbers} {flags} 0",
                f"4 1e999 {numbers[4:]} {flags}",
            ],
            f"5\t{numbers} {flags}",
        ],
        ("sample", "rnn", "a"): [
            f"1 {indexes} {flags}",
            f"1 {indexes} {indexes} {flags}",
            f"1 -{indexes} {flags}",
        ],
        ("sample", "rnn3", "a"): [f"1 {indexes} {indexes} {indexes} {flags}"],
        ("sample", "rnn2gender", "a"): [
            f"1 {indexes} {indexes} {flags} {side_feature}"
            for side_feature in ("1.0", "nan", "")
        ],
        ("sample", "txs2", "a"): [
            f" 1 {indexes}  {indexes} {flags}",
            f"1 {indexes} {flags}",
        ],
        ("sample", "novel", "a"): [
            f" 1 {indexes}  {indexes} {flags}",
            f"1 {indexes} {flags}",
        ],
    }
    return [
        (f"v1/{kind}/{subject}/{name}.txt", line_no, "v1", kind, subject, line)
        for (kind, subject, name), lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
