import json
from functools import partial
from urllib.parse import parse_qsl, urlsplit

import pytest

from batchwell import cli, folders
from batchwell.plans.movies.snapshots import open_history_table
from batchwell.plans.weather.enrichment import open_published_table
from batchwell.registry import discover_queries
from batchwell.sources.catalog import read_table
from batchwell.sources.jdbc import Database, DatabaseTable
from batchwell.sources.tables import StoredTable
from tests.support import assert_rows, list_data_files

SCHEMA_ARGS = ["--schema", "id long, name string"]


def test_list_prints_every_query_with_description(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()


def test_query_writes_result(spark, odd_tables, tmp_path):
    assert (
        cli.main(
            ["query", "row_count", "--data", odd_tables, "--output", f"{tmp_path}/out"],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").first() == (1100,)


def test_snapshot_and_backfill_write_to_same_history_table(spark, odd_tables, tmp_path):
    common_args = [
        "--data",
        odd_tables,
        "--output",
        str(tmp_path),
        "--date",
        "2024-03-10T12:00",
    ]
    assert cli.main(["snapshot", *common_args], spark) == 0
    assert (
        cli.main(["backfill", *common_args, "--since", "2024-03-10T12:00+01:00"], spark)
        == 0
    )
    assert open_history_table(spark, f"{tmp_path}/history").run_keys() == [
        "20240310T110000",
        "20240310T120000",
    ]


def test_strict_load_exits_with_status_1_on_malformed_record(spark, tmp_path):
    # The malformed record is synthetic.
    (tmp_path / "movies.csv").write_text("header\ntoo,few\n")
    args = ["load", "movies", "--data", str(tmp_path), "--output", f"{tmp_path}/table"]
    assert cli.main([*args, "--strict"], spark) == 1
    assert cli.main(args, spark) == 0


def test_land_writes_one_file_per_page(spark, odd_tables, tmp_path):
    source_args = [
        "--data",
        f"{odd_tables}/wildfires.parquet",
        "--order-key",
        "fod_id",
        "--page-size",
        "500",
    ]
    assert (
        cli.main(
            ["land", *source_args, "--output", str(tmp_path), "--date", "2024-03-10"],
            spark,
        )
        == 0
    )
    assert len(list_data_files(tmp_path, ".csv")) == 3


def test_stream_resumes_from_checkpoint(spark, odd_tables, tmp_path):
    for _ in range(2):
        assert (
            cli.main(
                [
                    "stream",
                    "consumed-objects",
                    "--data",
                    odd_tables,
                    "--output",
                    str(tmp_path),
                ],
                spark,
            )
            == 0
        )
    assert_rows(StoredTable(spark, tmp_path).read().groupBy().sum("uploads"), [(400,)])


def test_copies_table_between_databases(spark, frame, tmp_path, monkeypatch):
    url = f"jdbc:derby:{tmp_path}/db;create=true"
    source, target = (
        DatabaseTable(spark, Database(url), name) for name in ("films", "movies")
    )
    source.replace(frame("ID long", [(1,), (2,), (2,)]))
    target.replace(frame("MOVIE_ID long", [(9,)]))
    monkeypatch.setenv("DATABASE_URL", url)
    table_args = [
        "--source",
        "DATABASE_URL",
        "films",
        "--target",
        "DATABASE_URL",
        "movies",
    ]
    assert (
        cli.main(
            ["copy", *table_args, "--split-key", "ID", "--column", "ID", "movie_id"],
            spark,
        )
        == 0
    )
    assert_rows(target.read(), [(1,), (2,), (2,)])
    assert (
        cli.main(
            [
                "copy",
                *table_args,
                "--query",
                "SELECT DISTINCT ID * 10 AS MOVIE_ID FROM {source}",
            ],
            spark,
        )
        == 0
    )
    assert_rows(target.read(), [(10,), (20,)])


def test_weather_job_reads_api_key_from_environment(
    spark, odd_tables, tmp_path, monkeypatch
):
    def transport(request, timeout):
        return (200 if request.full_url.endswith("key=made-up") else 401), "{}"

    # This is a dummy API key.
    monkeypatch.setenv("WEATHER_KEY", "made-up")
    monkeypatch.setattr(
        cli, "HttpService", partial(cli.HttpService, transport=transport)
    )
    service_args = [
        "--url",
        "https://weather.example",
        "--secret",
        "key",
        "WEATHER_KEY",
        "--retry-limit",
        "1",
    ]
    run_args = ["--data", odd_tables, "--output", str(tmp_path), "--date", "2024-03-10"]
    assert cli.main(["weather", *service_args, *run_args], spark) == 0
    assert (
        open_published_table(spark, str(tmp_path)).read().count()
        == read_table(spark, odd_tables, "world_cities").count()
    )


@pytest.fixture
def serve(monkeypatch):
    """Mock a paginated JSON API that serves the given names, and return the CLI arguments for calling it."""
    service_cls = cli.HttpService

    def mock_api(*names):
        def transport(request, timeout):
            url = urlsplit(request.full_url)
            params = dict(parse_qsl(url.query))
            if url.path == "/count":
                return 200, str(len(names))
            records = [
                {"id": i, "name": name + params["mark"]} for i, name in enumerate(names)
            ]
            return 200, json.dumps(
                records[int(params.get("start") or params["seed"]) :][
                    : int(params["limit"])
                ]
            )

        monkeypatch.setattr(
            cli, "HttpService", partial(service_cls, transport=transport)
        )
        return [
            "--url",
            "https://api.example/rows",
            "--argument",
            "mark",
            "!",
            "--page-size",
            "2",
        ]

    return mock_api


def test_land_api_rerun_emits_changes_and_superseded_pages_expire(
    spark, serve, tmp_path
):
    pages_dir = f"{tmp_path}/pages"
    changes_dir = f"{tmp_path}/changes"
    run_args = [
        "--count-url",
        "https://api.example/count",
        "--output",
        pages_dir,
        "--date",
        "2024-03-10",
    ]
    for names in ("abc", "abd"):
        assert (
            cli.main(
                [
                    "land-api",
                    *serve(*names),
                    *run_args,
                    *SCHEMA_ARGS,
                    "--log",
                    str(tmp_path),
                    "x",
                    "y",
                ],
                spark,
            )
            == 0
        )
        assert (
            cli.main(
                [
                    "stream",
                    "object-changes",
                    "--data",
                    str(tmp_path),
                    "--output",
                    changes_dir,
                ],
                spark,
            )
            == 0
        )
    assert_rows(
        StoredTable(spark, changes_dir)
        .read()
        .select("put_id", "previous_put_id", "record_text", "copies_after"),
        [
            (1, None, "0,a!", 1),
            (1, None, "1,b!", 1),
            (2, None, "2,c!", 1),
            (4, 2, "2,c!", 0),
            (4, 2, "2,d!", 1),
        ],
    )
    assert len(list_data_files(pages_dir, ".csv")) == 4
    assert cli.main(["expire", pages_dir, "--before", "9999-01-01"], spark) == 0
    assert [path.read_text() for path in list_data_files(pages_dir, ".csv")] == [
        "id,name\n0,a!\n1,b!\n",
        "id,name\n2,d!\n",
    ]


def test_land_api_samples_by_seed_and_expire_only_lists_earlier_runs(
    spark, serve, tmp_path, monkeypatch, capsys
):
    run_args = [
        *serve(*"abcd"),
        *SCHEMA_ARGS,
        "--output",
        str(tmp_path),
        "--date",
        "2024-03-10",
        "--sample",
        "1",
    ]
    assert cli.main(["land-api", *run_args, "--seed", "0"], spark) == 0
    (first_file,) = list_data_files(tmp_path, ".csv")
    assert cli.main(["land-api", *run_args, "--seed", "3"], spark) == 0
    monkeypatch.setattr(folders, "_MADE", set())
    assert cli.main(["expire", str(tmp_path), "--before", "9999-01-01"], spark) == 0
    assert capsys.readouterr().out.splitlines()[0] == str(first_file.parents[2])
    assert {path.read_text() for path in list_data_files(tmp_path, ".csv")} == {
        "id,name\n0,a!\n",
        "id,name\n3,d!\n",
    }


def test_infer_api_ingests_without_explicit_schema(spark, serve, tmp_path):
    for row_args, expected_ids in (
        (["--rows", "3"], [0, 1, 2]),
        (["--sample", "1", "--seed", "2"], [2]),
    ):
        assert (
            cli.main(
                ["infer-api", *serve(*"abcd"), *row_args, "--output", str(tmp_path)],
                spark,
            )
            == 0
        )
        assert_rows(
            StoredTable(spark, tmp_path).read().select("id", "name"),
            [(n, "abc"[n] + "!") for n in expected_ids],
        )
