"""Compare the patch-list expressions with Python's parser. All cells, including the malformed ones, are synthetic."""

import ast
import random
import warnings

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from patchgauge.functions import patch_lists
from patchgauge.operators.inventory import select_open_patch_counts, parse_patch_lists
from patchgauge.session import create_local_dataframe
from patchgauge.sources.tables import read_inventory
from tests.support import assert_same_rows, make_patch_list, rows

FAILED = "{'State': 'Failed'}"
WELL_FORMED_CELL_COUNTS = {
    None: 0,
    "": 0,
    " \xa0\n": 0,
    "[ ]": 0,
    f"\u2003[{FAILED},]\n": 1,
    f"[{FAILED}, {FAILED}]": 2,
    "[7, -1.5e3, None, True, {'State': ' FAILED\\t'}, {}]": 1,
    """[{"State":"Failed",}]""": 1,
    "[{'State': '\\x46ai\\u006ced\\xa0'}]": 1,
    "[{'St\\141te': 'Failed'}]": 1,
    "[{'State': 'Installed', 'State': 'Failed'}]": 1,
    "[{1: 2, None: 3, 'State': 'Failed'}]": 1,
    "[{'Title': 'C:\\\\', 'State': 'Failed'}]": 1,
    "[{'Title': '\\U000e0001\\ufeff\\q\\a\\v\\0', 'State': 'Failed'}]": 1,
    "[{'State': 'Failed', 'T': datetime.datetime(2024, 1, 6, tzinfo=tzwinlocal())}]": 1,
    "[{'State': 'Failed', 'T': datetime.datetime(2024, 1, 6, "
    "tzinfo=datetime.timezone(datetime.timedelta(0), ')'))}]": 1,
    """[{'Title': "it's 'State': 'Failed' None,]", 'State': 'Installed'}]""": 0,
    make_patch_list(("KB1", "Installed")).replace(
        "'Fix KB1'", "\"'State': 'Failed'\""
    ): 0,
    make_patch_list(("KB1", "Installed")).replace(
        "'Fix KB1'", "'\\'State\\': \\'Failed\\''"
    ): 0,
    make_patch_list(*[("KB1", "FAILED")] * 200): 200,
    "[{'state': 'Failed'}]": 0,
    "[{'State': ['Failed']}, {'State': None}]": 0,
    f"[{{'Previous': {FAILED}}}]": 0,
    f"[[{FAILED}]]": 0,
    f'["{FAILED}"]': 0,
    "[" * 50 + "]" * 49 + f", {FAILED}]": 1,
}
MALFORMED_CELLS = [
    *(
        "nan",
        "[",
        "]",
        "[,]",
        "[1,,]",
        "[{,}]",
        "[1 2]",
        "[][]",
        "[],[]",
        "[],[0]",
        "[]],[[]",
        "'[]'",
        "[] (partial)",
    ),
    *(
        FAILED,
        f"[{FAILED}] junk",
        f"[{FAILED}, {{'State': 'Fai",
        f"[{FAILED} {FAILED}]",
        f"[{FAILED}}}]",
    ),
    *(
        f"[{FAILED}, lookup(1)]",
        f"[{FAILED}, (1, 2)]",
        f"[{FAILED}, {{1}}]",
        f"[{FAILED}, null]",
        f"[{FAILED}, Nonee]",
    ),
    *(
        f"[{FAILED}, 1 + 2]",
        f"[{FAILED},\xa0]",
        f"[{FAILED}, '\\xZZ']",
        f"[{FAILED}, 'a\nb']",
    ),
    make_patch_list(("KB1", "Failed"))[:-1],
]


def parse_patches_with_ast(cell):
    """Parse a cell with Python's AST without evaluating it. Return its patches, or None if it is malformed."""

    def is_supported_literal(node):
        match node:
            case ast.List():
                return all(map(is_supported_literal, node.elts))
            case ast.Dict():
                has_scalar_keys = all(
                    isinstance(key, (ast.Constant, ast.UnaryOp)) for key in node.keys
                )
                return has_scalar_keys and all(map(is_supported_literal, node.values))
            case (
                ast.UnaryOp(
                    op=ast.USub() | ast.UAdd(),
                    operand=ast.Constant(value=int() | float()),
                )
                | ast.Constant()
            ):
                return True
        return (
            isinstance(node, ast.Call) and ast.unparse(node.func) == "datetime.datetime"
        )

    def extract_fields(node):
        entries = {
            getattr(key, "value", None): getattr(value, "value", None)
            for key, value in zip(node.keys, node.values, strict=True)
        }
        return {
            name: entries[key] if isinstance(entries.get(key), str) else None
            for name, key in patch_lists.PATCH_KEYS.items()
        }

    try:
        with warnings.catch_warnings(action="ignore"):
            root = ast.parse((cell or "").strip() or "[]", mode="eval").body
    except SyntaxError:
        return None
    if not isinstance(root, ast.List) or not is_supported_literal(root):
        return None
    return [
        {"element_no": position, **extract_fields(node)}
        for position, node in enumerate(root.elts, 1)
        if isinstance(node, ast.Dict)
    ]


def parse_cells_with_spark(spark, cells):
    return rows(
        create_local_dataframe(spark, zip(cells), "cell string")
        .repartition(2)
        .select(
            "cell",
            patch_lists.parse_patches("cell").alias("patches"),
            patch_lists.is_malformed("cell").alias("malformed"),
            patch_lists.count_in_state("cell", "failed").alias("failed"),
            patch_lists.kb_ids_in_state("cell", "failed").alias("kb_ids"),
        )
    )


def assert_matches_python_parser(spark, cells):
    for actual in parse_cells_with_spark(spark, cells):
        patches = parse_patches_with_ast(actual["cell"])
        expected = {
            "cell": actual["cell"],
            "patches": patches,
            "malformed": patches is None,
            "failed": None,
            "kb_ids": None,
        }
        if patches is not None:
            failed_kb_ids = [
                patch["kb_id"]
                for patch in patches
                if (patch["patch_state"] or "").strip().lower() == "failed"
            ]
            expected |= {
                "failed": len(failed_kb_ids),
                "kb_ids": [kb_id for kb_id in failed_kb_ids if kb_id is not None],
            }
        assert actual == expected


def test_parses_well_formed_cells(spark):
    assert {
        row["cell"]: row["failed"]
        for row in parse_cells_with_spark(spark, WELL_FORMED_CELL_COUNTS)
    } == WELL_FORMED_CELL_COUNTS
    assert_matches_python_parser(spark, WELL_FORMED_CELL_COUNTS)


def test_flags_malformed_cells(spark):
    assert [
        row["cell"]
        for row in parse_cells_with_spark(spark, MALFORMED_CELLS)
        if not row["malformed"]
    ] == []
    assert_matches_python_parser(spark, MALFORMED_CELLS)


def test_detects_truncation_and_missing_brackets(spark):
    cell = (
        make_patch_list(("KB1", "Failed"))[:-1]
        + ", [1, {'a': []}], {'KBId': 'KB2', 'State': 'Failed'}]"
    )
    missing_bracket_cells = [
        cell[:i] + cell[i + 1 :] for i, char in enumerate(cell) if char in "[]{}"
    ]
    assert_matches_python_parser(
        spark,
        [cell[:length] for length in range(len(cell) + 1)] + missing_bracket_cells,
    )


def test_random_token_sequences_match_python_parser(spark):
    rng = random.Random(5)
    tokens = ["[", "]", "{", "}", ",", ",", ":", "1", "None", FAILED, FAILED, "[]"]
    assert_matches_python_parser(
        spark,
        [f"[{' '.join(rng.choices(tokens, k=rng.randrange(7)))}]" for _ in range(4000)],
    )


texts = (
    st.text(max_size=12)
    | st.text("'\"\\:, {}[]State", max_size=20)
    | st.sampled_from(["Failed", " failed\n", "KB1"])
)
keys = st.sampled_from([*patch_lists.PATCH_KEYS.values(), "state", 1, None])
scalars = (
    texts
    | st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
)
values = st.recursive(
    scalars,
    lambda children: st.lists(children, max_size=3) | st.dictionaries(keys, children),
    max_leaves=8,
)
arbitrary_cells = st.lists(values | st.dictionaries(keys, texts), max_size=4).map(repr)
scanner_format_cells = texts.map(
    lambda title: make_patch_list(("KB1", "Failed"), ("KB2", "Missing")).replace(
        "'Fix KB2'", repr(title)
    )
)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        arbitrary_cells | scanner_format_cells, min_size=60, max_size=60, unique=True
    )
)
def test_arbitrary_repr_output_matches_python_parser(spark, cells):
    assert_matches_python_parser(spark, cells)


def test_cell_text_is_never_executed(spark, tmp_path):
    marker_path = tmp_path / "ran"
    assert parse_cells_with_spark(spark, [f"[open({str(marker_path)!r}, 'w')]"])[0][
        "malformed"
    ]
    assert not marker_path.exists()


@pytest.mark.parametrize("tables", ["small_dir", "messy_dir"])
def test_parsed_and_raw_patch_lists_give_same_counts(spark, request, tables):
    inventory_df = read_inventory(spark, request.getfixturevalue(tables))
    assert_same_rows(
        select_open_patch_counts(parse_patch_lists(inventory_df), "row_id"),
        select_open_patch_counts(inventory_df, "row_id"),
    )
