import gzip

import pytest

from tallyhouse.sources import delimited, files
from tallyhouse.sources.delimited import (
    SINGLE_LINE,
    MULTILINE,
    ORIGIN,
    SOURCE_FILE,
    Dialect,
)
from tests.compare import assert_same_rows
from tests.helpers import settings, write_csv_file
from tests.odd_tables import EDGE_CASE_AIRPORTS, EDGE_CASE_FILE_NAMES, EDGE_CASE_STRINGS


def test_edge_case_strings_round_trip(spark, tmp_path):
    input_df = spark.createDataFrame(
        [(value, value) for value in EDGE_CASE_STRINGS], "a string, b string"
    )
    delimited.write_csv(input_df, str(tmp_path / "out"), dialect=MULTILINE)
    df = delimited.read_csv(spark, str(tmp_path / "out"), ["a", "b"], MULTILINE)
    assert_same_rows(
        df.drop(*ORIGIN),
        [(value or None, value or None) for value in EDGE_CASE_STRINGS],
    )


def test_columns_are_mapped_by_position_with_custom_separator(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'first;second\r\n1,5;"x;""y"""\r\nshort\r\n')
    df = delimited.read_csv(spark, str(tmp_path), ["a", "b"], Dialect(separator=";"))
    expected = [("1,5", 'x;"y"', None, None), ("short", None, "ragged", "short")]
    assert_same_rows(df.drop(SOURCE_FILE), expected)


@pytest.mark.parametrize(
    "dialect", [SINGLE_LINE, MULTILINE], ids=["lines", "multiline"]
)
@pytest.mark.parametrize("read", [delimited.read_csv, delimited.read_csv_by_header])
def test_malformed_rows_keep_raw_line_under_column_pruning(
    spark, tmp_path, read, dialect
):
    # The file is large enough for lines to span parser buffers, and has no trailing newline.
    lines = [
        ",".join([f"{i:0200}", '"x,""y"""', "", ""][: i % 4 + 1]) for i in range(12_000)
    ]
    (tmp_path / "a.csv").write_text("\n".join(["a,b,c", *lines]))
    df = read(spark, str(tmp_path), ["a", "b", "c"], dialect)
    expected_malformed = [
        ("ragged", line) for i, line in enumerate(lines) if i % 4 != 2
    ]
    assert_same_rows(df.select("fault", "raw_line").dropna(), expected_malformed)
    assert delimited.drop_malformed_rows(df).count() == 3000


def test_strict_read_fails_on_malformed_row(spark, tmp_path):
    path = write_csv_file(
        tmp_path / "_only.csv", ["a", "b"], [["1", "2"], ["1", "2", "3"]]
    )
    assert delimited.read_csv(spark, path, ["a", "b"]).count() == 2
    with pytest.raises(Exception, match="MALFORMED"):
        delimited.read_csv(spark, path, ["a", "b"], strict=True).select("a").collect()


def test_only_first_line_is_treated_as_header(spark, tmp_path):
    write_csv_file(tmp_path / "strange.csv", ["c1", "c2"], [["ad", "clicks"], ["1"]])
    write_csv_file(tmp_path / "mapped.csv", ["Click Count", "ad"], [["3", "2"]])
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"\nclicks\n4\n"))
    (tmp_path / "void.csv").touch()
    headers = {"click count": "clicks"}
    df = delimited.read_csv_by_header(
        spark, str(tmp_path), ["ad", "clicks"], headers=headers
    )
    unknown_header_rows = [
        (None, None, "unknown header", line) for line in ("ad,clicks", "1")
    ]
    expected = [("2", "3", None, None), (None, "4", None, None), *unknown_header_rows]
    assert_same_rows(df.drop(SOURCE_FILE), expected)


def test_columns_are_mapped_by_header_per_file(spark, tmp_path):
    write_csv_file(tmp_path / "plain.csv", ["ad", "clicks", "land"], [["1", "2", "3"]])
    write_csv_file(
        tmp_path / "turned.csv", ["\ufeffLand", " clicks", "ad"], [["6", "5", "4"]]
    )
    write_csv_file(tmp_path / "short.csv", ["land", "ad"], [["9", "7"], ["ad", "land"]])
    write_csv_file(
        tmp_path / "wide.csv", ["x,y", "z", "ad", "clicks"], [["-", "-", "10", "11"]]
    )
    write_csv_file(tmp_path / "bare.csv", ["ad"])
    df = delimited.read_csv_by_header(spark, str(tmp_path), ["ad", "clicks", "land"])
    expected = [
        ("1", "2", "3"),
        ("4", "5", "6"),
        ("7", None, "9"),
        ("land", None, "ad"),
        ("10", "11", None),
    ]
    assert_same_rows(df.drop(*ORIGIN), expected)


def test_header_applies_to_every_file_split(spark, tmp_path):
    rows = [(f"land {n}", f"ad {n}") for n in range(500)]
    path = write_csv_file(tmp_path / "long.csv", ["land", "ad"], rows)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        df = delimited.read_csv_by_header(spark, path, ["ad", "clicks", "land"])
        assert_same_rows(
            df.drop(*ORIGIN), [(ad, None, country) for country, ad in rows]
        )


@pytest.mark.parametrize("spelling", ["{}", "{}/", "file://{}"])
def test_path_columns_contain_directory_and_file_name(spark, tmp_path, spelling):
    root = tmp_path / "ATL" / "in box"
    names = [("ATL", "a (2).csv"), ("007", "50%25+é.csv"), ("a=b", "x=y.csv")]
    names += [
        ("ATL", "_late 50%+é.csv"),
        ("ATL", ".dot.csv"),
        ("_x", "f.csv"),
        ("f", "_[x]*.csv"),
    ]
    for airport, file_name in names:
        write_csv_file(root / airport / file_name, ["n"], [["1"]])
    write_csv_file(root / "stray.csv", ["n"], [["2"]])
    for marker in "_SUCCESS", "_temporary/0/part.csv", "b.csv._COPYING_":
        write_csv_file(root / "ATL" / marker, ["n"], [["3"]])
    path = spelling.format(root)
    for read in delimited.read_csv, delimited.read_csv_by_header:
        df = delimited.add_path_columns(read(spark, path, ["n"]), path, "airport")
        assert_same_rows(df, [(*name, "1", None, None) for name in names])
    files_df = delimited.add_path_columns(
        delimited.list_files(spark, path), path, "airport"
    )
    assert_same_rows(files_df, names)


@pytest.mark.parametrize(
    "open_tree",
    [
        delimited.list_files,
        lambda spark, path: delimited.read_csv(spark, path, ["n"]),
        lambda spark, path: files.fingerprint(spark, [path]),
    ],
    ids=["list", "read", "fingerprint"],
)
def test_file_listing_runs_once_without_a_task_per_directory(
    spark, tmp_path, open_tree
):
    for i in range(400):
        write_csv_file(tmp_path / f"A{i % 10}" / f"{i}.csv" / "part-0", ["n"], [["1"]])
    session = spark.newSession()
    sc = spark.sparkContext
    threshold_key = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    session.conf.unset(threshold_key)
    sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    try:
        open_tree(session, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(tmp_path)))
    task_count = sum(
        tracker.getStageInfo(stage_id).numCompletedTasks
        for job in jobs
        for stage_id in job.stageIds
    )
    # Allow extra tasks because fingerprinting also scans the listed files.
    assert 0 < task_count <= 2 * sc.defaultParallelism + 16
    assert session.conf.get(threshold_key, None) is None


def test_lists_hidden_files_across_many_directories(spark, tmp_path):
    names = [f"A{n % 3}/{n}.csv/{'_' * (n % 7 == 0)}part" for n in range(100)]
    paths = [write_csv_file(tmp_path / name, ["n"]) for name in names]
    (tmp_path / "A0" / "_empty").mkdir()
    assert files.list_hidden_files(spark, str(tmp_path)) == sorted(
        f"file:{path}" for path in paths[::7]
    )


def test_path_columns_round_trip_through_partitioned_write(spark, tmp_path):
    rows = [
        (*names, "1") for names in zip(EDGE_CASE_AIRPORTS, EDGE_CASE_FILE_NAMES * 2)
    ]
    rows.append(("__HIVE_DEFAULT_PARTITION__x", "a:b.csv", "1"))
    root = str(tmp_path / "tree")
    input_df = spark.createDataFrame(rows, "airport string, file_name string, n string")
    delimited.write_csv(input_df, root, partition_by=["airport", "file_name"])
    df = delimited.add_path_columns(
        delimited.read_csv(spark, root, ["n"]), root, "airport"
    )
    assert_same_rows(delimited.drop_malformed_rows(df), rows)
