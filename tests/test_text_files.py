from pathlib import Path

import pytest

from clickloom.jobs.click_logs import export_log_samples
from clickloom.jobs.ingest import ingest
from clickloom.sources import text
from clickloom.sources.records import parse_delimited, parse_quotas
from tests.helpers import assert_rows_equal, create_lines_df, create_session_with_conf


def test_lines_are_numbered_in_reading_order_across_files_and_splits(spark, tmp_path):
    files = {
        "b.txt": [f"b{n}" for n in range(900)],
        "a.txt": ["", "山", "same", "same"],
        "c.txt": ["c"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    lines_df = text.read_lines(
        create_session_with_conf(spark, {"spark.sql.files.maxPartitionBytes": 700}),
        str(tmp_path),
    )
    ordered_lines = [(name, line) for name in sorted(files) for line in files[name]]
    expected = [(line_id, *row) for line_id, row in enumerate(ordered_lines, 1)]
    assert_rows_equal(
        lines_df.selectExpr("line_id", "right(file_name, 5)", "line"), expected
    )


def test_named_inputs_are_concatenated_in_given_order(spark, tmp_path):
    (tmp_path / "z").write_text("1\n2\n")
    (tmp_path / "a").write_text("3\n")
    lines_df = text.read_named_lines(
        spark, {"train": str(tmp_path / "z"), "score": str(tmp_path / "a")}
    )
    assert_rows_equal(
        lines_df, [(1, "train", "1"), (2, "train", "2"), (3, "score", "3")]
    )


def test_parse_delimited_treats_quotes_as_literals_and_flags_malformed_lines(
    spark, tmp_path
):
    # Synthetic data; the last three lines are intentionally malformed.
    (tmp_path / "movies").write_bytes(
        '1|"Café|1990\n2|Two "Q" \n3|\nx|Bad\n|No id\n4\n'.encode("latin-1")
    )
    lines_df = text.read_lines(spark, str(tmp_path), "ISO-8859-1")
    parsed_df = parse_delimited(
        lines_df, "id BIGINT NOT NULL, title STRING", "|", more_fields=True
    )
    expected = [
        ("ok", 1, '"Café'),
        ("ok", 2, 'Two "Q" '),
        ("ok", 3, None),
        *[("bad", None, None)] * 3,
    ]
    assert_rows_equal(parsed_df.select("status", "id", "title"), expected)


def test_list_columns_drop_padding_and_truncate_to_max_length(spark, tmp_path):
    (tmp_path / "log.csv").write_text("id,tags\na,3.0..3.5.6\nb,\n")
    log_df = text.read_click_log(
        spark,
        str(tmp_path),
        "label",
        "",
        "id",
        [text.ListColumn("tags", 3, "max", ".")],
    )
    assert_rows_equal(log_df, [("a", [3, 3, 5], None), ("b", [], None)])
    with pytest.raises(ValueError, match="topics"):
        text.read_click_log(
            spark, str(tmp_path), "label", "", lists=[text.ListColumn("topics", 3)]
        )


def test_click_log_reads_categorical_columns_as_strings(spark, tmp_path):
    (tmp_path / "log.csv").write_text("click,I1,C.1\n1,2,007\n0,,1e5\n,3.5,\n")
    log_df = text.read_click_log(spark, str(tmp_path), label="click", dense="I[0-9]+")
    assert log_df.dtypes == [
        ("line_id", "bigint"),
        ("I1", "double"),
        ("C.1", "string"),
        ("label", "int"),
    ]
    assert_rows_equal(
        log_df, [(1, 2.0, "007", 1), (2, None, "1e5", 0), (3, 3.5, None, None)]
    )


def test_export_log_samples_writes_first_rows_in_order_with_per_log_headers(
    large, output
):
    log_df = large.range(9000).selectExpr(
        "9000 - id AS line_id", "int(id % 2) AS label", "string(9000 - id) AS c1"
    )
    logs = {"train": log_df, "test": log_df.drop("label")}
    export_log_samples(logs, output, {"train": 1, "test": 1})
    samples_df = export_log_samples(logs, output, {"train": 5000, "test": 3})
    expected = [("train", n, n % 2, str(n)) for n in range(1, 5001)] + [
        ("test", n, None, str(n)) for n in (1, 2, 3)
    ]
    assert_rows_equal(samples_df, expected)
    assert_rows_equal(output.read("train"), [(n % 2, str(n)) for n in range(1, 5001)])
    for name, header in (("train", "label,c1"), ("test", "c1")):
        files = list(Path(output.path(name)).glob("*.csv"))
        assert len(files) > 1 and {
            file.read_text().splitlines()[0] for file in files
        } == {header}


def test_ingest_quarantines_malformed_lines_unchanged_and_is_idempotent(spark, output):
    # Synthetic data; two lines are intentionally malformed.
    lines_df = create_lines_df(spark, quotas=["山 0", " 水\r", "山  5 ", "", "山 0"])
    for _ in range(2):
        ingest(parse_quotas(lines_df), output)
    assert_rows_equal(
        output.read("records").drop("file_name"),
        [(1, "山", 1, 0.0), (2, "水", 0, 0.0), (5, "山", 1, 0.0)],
    )
    assert_rows_equal(
        output.read("quarantine"), [(3, "quotas", "山  5 "), (4, "quotas", "")]
    )
    assert output.read_report("line_counts") == [{"ok": 3, "header": 0, "bad": 2}]
