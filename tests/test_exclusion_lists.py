"""Tests for former-staff exclusion lists. The malformed JSON here is synthetic test data."""

from tests.support import collect_sorted_tuples, make_upload_row
from tillscore.sources import queries
from tillscore.storage.publication import Publication

NO_OP_LISTS = ['{"former_staff": []}', '{"Former_Staff": ["Ada"]}', "{}"]
INVALID_LISTS = [
    *[
        "",
        "null",
        '["Ada"]',
        '[{"former_staff": []}]',
        '{"former_staff": ["Ada"',
        "{} {}",
    ],
    *[
        '{"former_staff": "Ada"}',
        '{"former_staff": null}',
        '{"former_staff": ["Ada", 1]}',
    ],
    *['{"former_staff": [["Ada"]]}', "{'former_staff': []}", '{"note": NaN}'],
]


def test_entries_preserve_position_and_raw_name(spark, land):
    body = (
        '{\n "note": 1,\n "former_staff": [" Zo\\u00eb Q. ", null, "", "NA", "NA"]\n}\n'
    )
    entries_df = queries.ingest_exclusion_files(
        spark, land(exclusion_files=[make_upload_row(9, body)])
    )
    assert collect_sorted_tuples(entries_df) == [
        (9, 1, " Zoë Q. ", "zoë q"),
        (9, 2, None, ""),
        (9, 3, "", ""),
        (9, 4, "NA", "na"),
        (9, 5, "NA", "na"),
    ]


def test_only_invalid_lists_are_rejected(spark, land, tmp_path):
    bodies = INVALID_LISTS + NO_OP_LISTS
    input_dir = land(
        exclusion_files=[
            make_upload_row(file_id, body) for file_id, body in enumerate(bodies)
        ]
    )
    assert queries.ingest_exclusion_files(spark, input_dir, str(tmp_path)).isEmpty()
    rejects = queries.rejected_files(spark, input_dir).collect()
    assert set(
        Publication(spark, str(tmp_path)).read("rejected_files").collect()
    ) == set(rejects)
    assert sorted(bodies[row.file_id] for row in rejects) == sorted(INVALID_LISTS)
    for row in rejects:
        assert (row.source_table, row.reason) == (
            "exclusion_files",
            "unreadable",
        ) and row.detail


def test_reupload_can_remove_an_exclusion(spark, land):
    files = [
        make_upload_row(1, '{"former_staff": ["Ada", "Bo"]}', "a.json", day=1),
        make_upload_row(2, '{"former_staff": ["Bo", "BO"]}', "a.json", day=2),
        make_upload_row(3, '{"former_staff": ["bo."]}', "b.json"),
    ]
    assert collect_sorted_tuples(
        queries.current_exclusions(spark, land(exclusion_files=files))
    ) == [("bo", 2)]
