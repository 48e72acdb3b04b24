"""End-to-end tests from CSV ingestion to reports. The malformed files are synthetic."""

import csv
import gzip
import random
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql.functions import spark_partition_id

from crossfoot import cli, labels
from crossfoot.operators.serving import (
    REJECTED_REQUESTS,
    REQUEST_LOG,
    read_request_rows,
)
from crossfoot.operators.uploads import (
    check_requests,
    validate_request_headers,
    scan_ledger,
)
from crossfoot.plans.reports import DEVIATION_FILES, export_deviation_files
from crossfoot.plans.uploads import (
    reconcile_files,
    reconcile_uploads,
    scan_register_files,
)
from crossfoot.sources.csv_files import WHOLE_FILE_SETTING, CsvFiles
from crossfoot.sources.store import Store
from crossfoot.sources.tables import read_table
from crossfoot.sources.uploads import UploadNamingError, Uploads, read_upload_files
from tests.made_up import SUPPLIER_GSTIN, make_ledger_line, make_upload_request
from tests.support import (
    append_input_files,
    assert_matches_sql,
    assert_same_rows,
    settings,
    fetch_sql_rows,
    create_table_df,
)

RECORD_COLUMNS = ["request_id", "record_no", "header_fields", "raw_record"]


def test_block_reads_match_whole_file_parsing(spark, tmp_path):
    rng = random.Random(29)
    # Generate synthetic CSV text from random tokens to fuzz the parser.
    tokens = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "\r", " ", "a", "é"]
    texts = {
        request_id: "".join(rng.choices(tokens, k=rng.randrange(160)))
        for request_id in range(40)
    }
    texts |= {40: "", 41: "\ufeff", 42: '\ufeff"h\n"\n\n' + '"a\n\n \r\nb",c\r\n' * 30}
    for request_id, text in texts.items():
        (tmp_path / f"{request_id}.csv").write_bytes(text.encode())
    rows = [
        {"request_id": request_id, "register_csv": text}
        for request_id, text in texts.items()
    ]
    expected = Uploads.from_table(create_table_df(spark, "ledger_uploads", rows))

    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": 32, WHOLE_FILE_SETTING: 20}
    ):
        actual = read_upload_files(spark, str(tmp_path), labels.REGISTER)
    assert_same_rows(
        actual.records.select(RECORD_COLUMNS),
        expected.records.select(RECORD_COLUMNS).collect(),
    )
    assert_same_rows(actual.requests.select("request_id"), zip(texts))


def test_tiny_files_share_partitions_and_larger_files_are_distributed(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    tiny_texts = (
        ["a,b\n1,2\n1,2\n", " \r\n", "\ufeff", 'a\n"never closed'] * 5 * parallelism
    )
    large_texts = ["a,b\n" * 50_000] * 12
    texts = dict(
        enumerate([*tiny_texts, *large_texts, "x" * 2**16, "x" * (2**16 + 1), ""])
    )
    for file_id, text in texts.items():
        (tmp_path / f"{file_id}.csv").write_bytes(text.encode())

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8m"}):
        texts_df = CsvFiles(spark, str(tmp_path)).small_texts()
        files = texts_df.withColumn("task", spark_partition_id()).collect()
    assert_same_rows(
        ((row.file.rpartition("/")[2], row.text) for row in files),
        ((f"{file_id}.csv", text) for file_id, text in texts.items() if text),
    )
    assert len({row.task for row in files if row.text in tiny_texts}) <= parallelism
    assert (
        len({row.task for row in files if row.text in large_texts})
        >= len(large_texts) / 2
    )


def test_file_and_table_inputs_produce_same_request_log(
    spark, messy, messy_dir, tmp_path
):
    for column in ("register_csv", "portal_csv"):
        (tmp_path / column).mkdir()
        for request in messy["ledger_uploads"]:
            if request[column] is not None:
                compressed = gzip.compress(request[column].encode())
                (tmp_path / column / f"{request['request_id']}.csv.gz").write_bytes(
                    compressed
                )
    folders = (str(tmp_path / name) for name in ("register_csv", "portal_csv", "out"))
    log_df = reconcile_files(spark, *folders).drop("case_id")
    expected = fetch_sql_rows(messy_dir, "stream_reconcile_uploads")
    assert_same_rows(log_df, (tuple(map(row.get, log_df.columns)) for row in expected))


@pytest.mark.parametrize("names", [["ledger.csv"], ["1.csv", "01.txt"]])
def test_rejects_file_names_with_missing_or_duplicate_request_ids(
    spark, tmp_path, names
):
    for name in names:
        (tmp_path / name).write_text("a,b\n")
    with pytest.raises(UploadNamingError):
        read_upload_files(spark, str(tmp_path), labels.REGISTER)


def test_malformed_quoting_does_not_affect_other_requests(spark):
    lines = [make_ledger_line(1, "A1", 1000, 180)]
    rows = [
        make_upload_request(1, lines, lines, register_csv='a,"b\rc\n'),
        make_upload_request(2, lines, lines),
    ]
    status_df = check_requests(
        Uploads.from_table(create_table_df(spark, "ledger_uploads", rows))
    )
    expected = [(1, "bad_register_columns"), (2, "accepted")]
    assert_same_rows(status_df.select("request_id", "status"), expected)


def test_requests_are_processed_once_and_reports_are_readable(spark, tmp_path):
    register = [make_ledger_line(1, "A1", 1000, 180)]
    portal = [make_ledger_line(1, "A1", 1000, 185)]
    output_dir = str(tmp_path / "out")
    first_batch = [
        make_upload_request(1, register, portal),
        make_upload_request(2, register, portal, portal_csv=None),
    ]
    reconcile_uploads(
        spark, append_input_files(tmp_path, ledger_uploads=first_batch), output_dir
    )
    data_dir = append_input_files(
        tmp_path,
        ledger_uploads=[
            make_upload_request(3, register, []),
            make_upload_request(4, [], []),
        ],
    )
    for _ in range(2):
        assert reconcile_uploads(spark, data_dir, output_dir).count() == 3

    store = Store(spark, output_dir)
    assert store.version == 2
    assert store.read(REQUEST_LOG).count() == 4
    assert_same_rows(store.read(REJECTED_REQUESTS), [(2, "missing_portal")])
    assert_same_rows(
        read_request_rows(store, labels.AGGREGATION, 1),
        [
            (1, labels.MATCHED_EXACT, SUPPLIER_GSTIN, "A1", 180, 185),
            (1, "GrandTotal", "", "", 180, 185),
        ],
    )
    assert_same_rows(
        read_request_rows(store, labels.SUMMARY, 4), [(4, "GrandTotal", "", 0, 0)]
    )


def test_request_filter_and_column_pruning_apply_before_explode(spark, messy_dir):
    uploads = Uploads.from_table(read_table(spark, messy_dir, "ledger_uploads"))
    filtered_uploads = uploads.only(spark.range(3).toDF("request_id"))
    plan = (
        scan_ledger(filtered_uploads, labels.REGISTER)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.rindex("Generate") < plan.index("LeftSemi")
    assert "portal_csv" not in plan
    assert (
        "Generate"
        not in validate_request_headers(uploads)._jdf.queryExecution().toString()
    )


def test_rescan_archives_only_new_requests(spark, tmp_path):
    lines = [make_ledger_line(1, "A1", 1000, 180)]
    archive_dir = tmp_path / "archive"
    for request_id in (1, 2):
        data_dir = append_input_files(
            tmp_path, ledger_uploads=[make_upload_request(request_id, lines, lines)]
        )
        scanned_df = scan_register_files(spark, data_dir, str(archive_dir))
        assert (
            scanned_df.count()
            == len(list(archive_dir.rglob("part-*.txt")))
            == request_id
        )


def test_export_writes_one_standard_csv_file_per_company(spark, messy, tmp_path):
    edge_case_numbers = [' 7, "a"\r\nb\rc ', "\\", '""', "#1"]
    lines = [
        make_ledger_line(90_000 + i, number, 1, -5)
        for i, number in enumerate(edge_case_numbers)
    ]
    append_input_files(tmp_path, purchase_register=lines)
    data_dir = append_input_files(tmp_path, **messy)
    output_dir = str(tmp_path / "out")
    stale_location = (
        export_deviation_files(spark, data_dir, output_dir).first().file_location
    )
    records_df = export_deviation_files(spark, data_dir, output_dir)
    report_df = records_df.drop("file_location", "record_no")
    assert_matches_sql(report_df, data_dir, "customer_deviation_report")

    store = Store(spark, output_dir)
    rows = records_df.orderBy("record_no").collect()
    files = store.read(DEVIATION_FILES).collect()
    assert sorted(file.gstin for file in files) == sorted({row.gstin for row in rows})
    (superseded_folder,) = (
        folder for folder in store.superseded_folders() if "deviation_csv" in folder
    )
    assert superseded_folder.rpartition("/")[2] in stale_location
    for gstin, location, _ in files:
        company_rows = [row for row in rows if row.gstin == gstin]
        assert company_rows == sorted(
            company_rows, key=lambda row: (row.Datasource != labels.PORTAL, row.row_id)
        )
        expected_rows = [
            ["" if value is None else str(value) for value in row[2:]]
            for row in company_rows
        ]
        with open(
            unquote(urlparse(location).path), newline="", encoding="utf-8"
        ) as file:
            assert list(csv.reader(file)) == [report_df.columns, *expected_rows]


def test_cli_reconciles_two_files_and_exports_csv_report(spark, tmp_path, capsys):
    invoice_no = ' 7, "a"\nb '
    request = make_upload_request(
        5,
        [make_ledger_line(1, invoice_no, 1000, 180)],
        [make_ledger_line(1, invoice_no, 1000, 200)],
    )
    paths = {
        name: str(tmp_path / name)
        for name in ("my books.csv", "portal.csv", "out", "export")
    }
    (tmp_path / "my books.csv").write_bytes(request["register_csv"].encode())
    (tmp_path / "portal.csv").write_bytes(request["portal_csv"].encode())
    common_args = ["--output", paths["out"], "--request-id", "5"]
    file_args = ["--register", paths["my books.csv"], "--portal", paths["portal.csv"]]

    cli.main(["reconcile", *file_args, "--tolerance", "20", *common_args])
    assert capsys.readouterr().out == "accepted: 1\n"
    cli.main(["export", "--to", paths["export"], *common_args])
    (export_path,) = (tmp_path / "export" / labels.MAIN_OUTPUT).glob("*.csv")
    with export_path.open(newline="") as file:
        rows = list(csv.DictReader(file))
    assert [
        (row["Datasource"], row["invoiceno"], row["Final_Remarks"]) for row in rows
    ] == [
        (labels.PORTAL, invoice_no, labels.MATCHED_EXACT),
        (labels.REGISTER, invoice_no, labels.MATCHED_EXACT),
    ]
