"""Tests for audits without reference SQL, and edge cases for those that have it."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise

from tests import brute_force
from tests.brute_force import name_key
from tests.support import (
    assert_same_rows,
    checkout,
    make_fee_row,
    leaver,
    read_table,
    collect_sorted_tuples,
    make_upload_row,
    read_sorted_uploads,
)
from tillscore.audits import queries
from tillscore.storage.publication import Publication


def read_staff_store_pairs(data_dir, table_name):
    staff_col = "transaction_by" if table_name == "checkouts" else "staff"
    return [
        (
            "nan" if row[staff_col] in brute_force.MISSING_TOKENS else row[staff_col],
            row["store_id"],
        )
        for row in read_table(data_dir, table_name)
    ]


def test_near_misses_match_brute_force(spark, folder):
    former_staff_keys = {
        name_key(row["staff_name"]) for row in read_table(folder, "former_staff")
    }
    names = {
        name
        for name, _ in read_staff_store_pairs(folder, "checkouts")
        + read_staff_store_pairs(folder, "fee_lines")
    }
    expected = [
        (name, former_key, brute_force.edit_distance(key, former_key))
        for name, key in zip(names, map(name_key, names))
        for former_key in former_staff_keys
        if key not in former_staff_keys and min(len(key), len(former_key)) >= 8
        if brute_force.is_within_edit_distance(2, key, former_key)
    ]
    assert_same_rows(queries.near_miss_former_staff(spark, folder).collect(), expected)


def test_near_misses_compare_long_names_without_truncation(spark, land):
    long_suffix = " covering the late shift" * 100
    names = [
        f"Ada Lane{long_suffix} x",
        f"Ada Lane{long_suffix} xyz",
        "Ada Lnae",
        "Ada Lan",
    ]
    input_dir = land(
        checkouts=map(checkout, names),
        former_staff=map(leaver, [f"Ada Lane{long_suffix}", "Ada Lane"]),
    )
    actual = collect_sorted_tuples(
        queries.near_miss_former_staff(spark, input_dir), "staff", "distance"
    )
    assert actual == [(names[0], 2), ("Ada Lnae", 2)]


def test_alias_groups_match_brute_force(spark, folder):
    txn_counts = Counter(
        name for name, _ in read_staff_store_pairs(folder, "checkouts")
    )
    stores_by_staff = defaultdict(set)
    for name, store in read_staff_store_pairs(
        folder, "checkouts"
    ) + read_staff_store_pairs(folder, "fee_lines"):
        stores_by_staff[name].add(store)

    def is_alias(a, b):
        keys = name_key(a), name_key(b)
        comparable = (
            stores_by_staff[a] & stores_by_staff[b] and min(map(len, keys)) >= 8
        )
        return keys[0] == keys[1] or (
            comparable and brute_force.is_within_edit_distance(1, *keys)
        )

    groups = brute_force.components(
        stores_by_staff, (p for p in combinations(stores_by_staff, 2) if is_alias(*p))
    )
    expected = [
        (name, min(group, key=lambda member: (-txn_counts[member], member)), len(group))
        for group in groups
        for name in group
    ]
    assert_same_rows(queries.staff_alias_groups(spark, folder).collect(), expected)


def test_aliases_are_transitive_but_fuzzy_matches_require_a_shared_store(spark, land):
    names_by_store = {
        1: ["Ada Lanes", "Ada Lane"],
        2: ["ADA LANE", "Ada Land", "Ada Land"],
        3: ["Ada Lanz"],
    }
    rows = [
        checkout(name, store_id=store)
        for store, names in names_by_store.items()
        for name in names
    ]
    groups_df = queries.staff_alias_groups(spark, land(checkouts=rows))
    assert collect_sorted_tuples(groups_df, "main_staff", "group_size") == [
        *[("Ada Land", 4)] * 4,
        ("Ada Lanz", 1),
    ]


def test_overlaps_span_midnight_and_exclude_adjacent_intervals(spark, land):
    intervals = {
        "Touching": [(1, "05 23:59:30"), (1, "06 00:00:30"), (1, "06 00:00:30")],
        "Nested": [(30, "06 00:29:59"), (1 / 60, "06 00:29:59"), (1, "06 09:00:00")],
    }
    rows = [
        checkout(name, minutes, f"2024-03-{end}")
        for name in intervals
        for minutes, end in intervals[name]
    ]
    overlaps_df = queries.overlapping_checkouts(spark, land(checkouts=rows))
    assert collect_sorted_tuples(overlaps_df) == [
        (1, "Nested", 3, 2, 2),
        (1, "Touching", 2, 0, 1),
    ]


def test_overlaps_ignore_duplicates_and_invalid_times_but_keep_null_keys(spark, land):
    # The first two durations both round to 60 seconds and cross a time bucket boundary.
    valid_times = [
        (1, "03:00:30"),
        (1.001, "03:00:30"),
        (0.25, "03:00:30"),
        (1, "02:59:30"),
    ]
    invalid_times = [(None, "03:00:30"), (0, "03:00:30"), (31, "03:00:30"), (1, "soon")]
    rows = [
        checkout(None, minutes, f"2024-03-05 {end}", store_id=store)
        for store in (None, 1)
        for minutes, end in valid_times + invalid_times
    ]
    input_dir = land(checkouts=[*rows * 3, checkout("Ada", at=None)])
    overlaps_df = queries.overlapping_checkouts(spark, input_dir)
    assert set(collect_sorted_tuples(overlaps_df)) == {
        (None, "nan", 3, 2, 2),
        (1, "nan", 3, 2, 2),
    }


def test_unparseable_values_are_quarantined_with_their_rows(spark, land, tmp_path):
    input_dir = land(
        checkouts=[
            checkout("Ada", "1:30", "soon"),
            checkout("Bo", "NA", None),
            checkout("Cy"),
        ],
        fee_lines=[make_fee_row("Di", cash_value="$5")],
    )
    queries.validate_exports(spark, input_dir, str(tmp_path))
    quarantine = Publication(spark, str(tmp_path))
    assert collect_sorted_tuples(
        quarantine.read("checkouts"), "transaction_by", "column_name", "raw_text"
    ) == [
        ("Ada", "transaction_completed", "soon"),
        ("Ada", "transaction_time", "1:30"),
    ]
    assert collect_sorted_tuples(quarantine.read("fee_lines"), "staff", "raw_text") == [
        ("Di", "$5")
    ]


def test_reupload_changes_match_brute_force(spark, folder):
    uploads_by_path, expected = defaultdict(list), []
    for file in read_sorted_uploads(folder, "checkout_files"):
        reason, rows = brute_force.parse_checkout_csv(file["file_body"])
        uploads_by_path[file["file_path"]].append(
            (file["file_id"], bool(reason), Counter(rows))
        )
    for path, uploads in uploads_by_path.items():
        for (old_id, _, old), (new_id, rejected, new) in pairwise(uploads):
            diff_counts = [rows.total() for rows in (old & new, new - old, old - new)]
            affected_staff = {row[0] for row in (new - old) + (old - new)}
            expected.append(
                (new_id, path, old_id, rejected, *diff_counts, len(affected_staff))
            )
    assert_same_rows(queries.reupload_changes(spark, folder).collect(), expected)


def test_rejected_reupload_removes_all_previous_rows(spark, land):
    bodies = [
        "TransactionBy\nAda\nAda\nBo",
        'Note,TransactionBy\nx,"Ada"\ny,Cy',
        "Cashier\nAda",
    ]
    files = [
        make_upload_row(file_id, body, "a.csv") for file_id, body in enumerate(bodies)
    ]
    assert collect_sorted_tuples(
        queries.reupload_changes(spark, land(checkout_files=files))
    ) == [
        (1, "a.csv", 0, False, 1, 1, 2, 3),
        (2, "a.csv", 1, True, 0, 0, 2, 2),
    ]
