"""Small synthetic test tables with frequent malformed values, ties, late-arriving rows and one hot key."""

import json
import random
from datetime import timedelta
from urllib.parse import quote_plus

from patchgauge.schema import FEATURE_HEADERS, LABEL_HEADER, REQUIRED_COLUMNS
from tests.support import (
    BASE_TIMESTAMP,
    add_to_table,
    csv_file,
    make_message_row,
    make_patch_list,
    record,
    report,
    make_server_row,
    make_upload_row,
    week_date,
    make_inventory_workbook,
)

ACCOUNT_IDS = [
    "007",
    "007",
    "007",
    "7",
    " 007",
    "",
    "A",
    "a",
    "é",
    "😀",
    "\uffee",
    'x,"y"\nz',
    None,
]
RESOURCE_IDS = (
    ["unknown"] * 6 + ["", None, "I-1", " i-1"] + [f"i-{i}" for i in range(14)]
)
SNAPSHOT_DATES = [
    week_date(0),
    week_date(1),
    week_date(2),
    week_date(3),
    week_date(4),
    week_date(6),
    week_date(2) + timedelta(days=3),
]
VALUES_BY_COLUMN = {
    "cloud_region": ["north-1", "NORTH-1", "ALL", "", None],
    "patch_group": ["sat_22:00"] * 9
    + ["sat_22:00_rollingreboot"] * 5
    + ["SAT_22:00", "\xa0sat_22:00", "x", " ", None],
    "ec2_state": ["running"] * 4
    + ["\xa0Running\n", "STOPPED", "stopped\t", "ARRÊTÉ", "", None],
    "ssm_ping_status": [
        "Online",
        " online",
        "ConnectionLost",
        "Connection Lost",
        "Inactive",
        "\u2003",
        "",
        None,
    ],
    "total_noncompliant_count": [
        "0",
        "3",
        " 2.5",
        "1e1",
        "+1",
        "-1",
        "-0.5",
        "1e999",
        "nan",
        "3d",
        "٣",
        "1,204",
        "",
        None,
    ],
    "platform_details": [
        "Windows",
        "linux/unix",
        "Linux on WINDOWS",
        "Other",
        "",
        None,
    ],
    "uptime": [
        "365 days",
        "+366  days",
        " -2 days\n",
        "400 Days",
        "400days",
        "1.5 days",
        "9" * 20 + " days",
        "1 day",
        None,
    ],
}


def _random_patch_list_cell(rng, state):
    well_formed = make_patch_list(
        *(
            (f"KB{rng.randrange(9)}", rng.choice([state] * 4 + ["Installed"]))
            for _ in range(rng.randrange(5))
        )
    )
    edge_cases = [
        f"[7, {{'State': ' {state.upper()}\\t', 'KBId': 'KB1'}}, {{}}, [{{'State': '{state}'}}],]",
        f"""[{{"KBId": 5, "State": "{state}"}}, {{'state': '{state}'}}, "{{'State': '{state}'}}"]""",
        f"{{'State': '{state}'}}",
        *(
            well_formed[:-9],
            well_formed + well_formed,
            well_formed + " x",
            f"\xa0{well_formed}\n",
            "[ ]",
            "[f(1)]",
            "nan",
            " ",
            "",
            None,
        ),
    ]
    return well_formed if rng.random() < 0.75 else rng.choice(edge_cases)


def _random_server_row(rng):
    snapshot_date = rng.choice(SNAPSHOT_DATES)
    return make_server_row(
        snapshot_date=snapshot_date,
        loaded_at=BASE_TIMESTAMP
        + (snapshot_date - week_date(0))
        + timedelta(hours=rng.choice([0, 0, 0, 35.99, 36, 400])),
        account_id=rng.choice(ACCOUNT_IDS),
        resource_id=rng.choice(RESOURCE_IDS),
        installed_pending_reboot=_random_patch_list_cell(rng, "InstalledPendingReboot"),
        failed_patch=_random_patch_list_cell(rng, "Failed"),
        missing_patch=_random_patch_list_cell(rng, "Missing"),
        **{name: rng.choice(values) for name, values in VALUES_BY_COLUMN.items()},
    )


def _random_upload_rows(rng):
    def random_workbook():
        return make_inventory_workbook([_random_server_row(rng) for _ in range(30)])

    content_by_key = {
        "t/raw/1/a.xlsx": random_workbook(),
        "t/raw/1/B.xlsx": random_workbook(),
        "t/raw/1/sub/a.xlsx": random_workbook(),
        "t/raw/raw/é +%/a.xlsx": random_workbook(),
        "t/raw/processed/é +%/a.xlsx": random_workbook(),
        "t/incoming/a.xlsx": random_workbook(),
        "a.xlsx": random_workbook(),
        "t/raw/cut/a.xlsx": random_workbook()[:500],
        "t/raw/cut/b.xlsx": random_workbook(),
        "t/raw/empty/a.xlsx": b"",
        "t/raw/headers/a.xlsx": make_inventory_workbook([]),
        "t/raw/narrow/a.xlsx": make_inventory_workbook(
            [make_server_row()], REQUIRED_COLUMNS[:-2]
        ),
        "t/raw/notes/a.XLSX": random_workbook(),
        "t/raw/quiet/a.xlsx": random_workbook(),
    }
    return [
        make_upload_row(f"s3://raw/{key}", content, BASE_TIMESTAMP + timedelta(weeks=3))
        for key, content in content_by_key.items()
    ]


def _random_message_rows(rng, object_keys):
    def random_record():
        valid_record = record(
            quote_plus(rng.choice(object_keys), safe="/"),
            "raw",
            rng.choice(["01", "02", None]),
        )
        return rng.choice(
            [valid_record] * 12
            + [
                None,
                7,
                json.dumps(valid_record),
                record("a%zz"),
                record(""),
                record("a", None),
            ]
        )

    timestamps = [
        BASE_TIMESTAMP + timedelta(minutes=15 * step, microseconds=offset)
        for step in range(12)
        for offset in (0, 1)
    ]
    messages = [
        make_message_row(
            *(random_record() for _ in range(rng.randrange(4))),
            sent_at=rng.choice(timestamps),
        )
        for _ in range(150)
    ]
    valid_payload = make_message_row(record("a"))["payload"]
    malformed_messages = [
        make_message_row(payload=text)
        for text in (
            None,
            "",
            "hello",
            "[]",
            "{}",
            valid_payload[:-1],
            valid_payload + " x",
            valid_payload + valid_payload,
        )
    ]
    return messages + malformed_messages + rng.sample(messages, 20)


def _random_training_file(rng):
    header = rng.sample(
        ["AccountId", "AccountName", "Other", *FEATURE_HEADERS, LABEL_HEADER],
        rng.choice([21, 23, 23]),
    )

    def random_cell(column):
        if column in ("AccountId", "AccountName", "Other"):
            return rng.choice(
                [f"0{rng.randrange(30)}"] * 5
                + ["", " ", '""', '"a,b"', '"a ""b"""', '"a\n\nb"', 'a"b']
            )
        if column == "Linux_Count":
            return "0.1"
        edge_cases = ["", "", " ", " 4 ", "1e1", '"3"', "inf", '"12,5"']
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.04
            else str(round(rng.expovariate(0.3), rng.choice([0, 2])))
        )

    lines = [",".join(header)]
    lines += [
        ",".join(map(random_cell, header)) + rng.choice([""] * 12 + [",", "\n"])
        for _ in range(rng.randrange(40))
    ]
    return csv_file(
        rng.choice(["", "\ufeff", "\n"])
        + rng.choice(["\n", "\r\n"]).join(lines)
        + rng.choice(["", "\n"])
    )


def write_messy_tables(data_dir, seed=1):
    rng = random.Random(seed)
    uploads = _random_upload_rows(rng)
    object_keys = [
        upload["file_uri"].removeprefix("s3://raw/") for upload in uploads[:-1]
    ] + ["t/raw/gone/a.xlsx", "raw"]
    percentages = [0.0, 100.0, 12.5, 50.0, 87.25, 99.9, -1.0, 100.5, float("nan"), None]
    reports = [
        report(
            rng.choice(ACCOUNT_IDS),
            rng.choice(percentages),
            rng.choice([*SNAPSHOT_DATES, week_date(5), None]),
            BASE_TIMESTAMP + timedelta(rng.randrange(2)),
        )
        for _ in range(200)
    ]
    add_to_table(
        data_dir,
        "server_inventory",
        [_random_server_row(rng) for _ in range(700)]
        + [make_server_row(account_id="alone", resource_id=None)],
    )
    add_to_table(data_dir, "drop_files", uploads)
    add_to_table(data_dir, "arrival_events", _random_message_rows(rng, object_keys))
    add_to_table(data_dir, "compliance_labels", reports)
    add_to_table(
        data_dir,
        "training_files",
        [_random_training_file(rng) for _ in range(25)]
        + [csv_file(""), csv_file("a,b\n1,2")],
    )
