"""Test job execution: the CLI, the shared checkpoint directory and physical query plans."""

import re
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader

from landloom import cli, workspace
from landloom.jobs import JOBS
from landloom.sources.stored import StoredTable
from tests.support.tables import make_tables


def explain_plan(df):
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def test_cli_lists_and_runs_jobs(spark, tables, tmp_path, capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    cli.main(["run", "permit_validation", tables.folder, "--output-dir", str(tmp_path)])
    assert StoredTable(
        spark, f"{tmp_path}/permit_validation_result"
    ).read().count() == len(tables.permits)
    assert StoredTable(spark, f"{tmp_path}/valid_permits").exists()


def fake_cluster_session(conf):
    """Return a stub cluster SparkSession whose checkpoint directory has not been set."""
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_cluster_uses_shared_checkpoint_dir_without_local_fallback():
    assert (
        workspace.get_shared_folder(
            fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(fake_cluster_session({}))


def test_permit_locations_plan_has_no_shuffle_nested_loop_join_or_python_udf(
    spark, data_dir
):
    plan = explain_plan(JOBS["permit_locations"](spark, data_dir))
    assert not re.search(r"\bExchange|NestedLoop|Cartesian|Python|Arrow", plan)


@pytest.mark.parametrize(
    "job, most",
    [("permit_locations", 3), ("location_coverage", 1), ("permit_place_names", 2)],
)
def test_large_permits_table_scan_count_is_bounded(
    spark, tables, as_if_large, monkeypatch, job, most
):
    rows_read = spark.sparkContext.accumulator(0)
    original_parquet = DataFrameReader.parquet

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_parquet_with_counter(reader, path):
        df = original_parquet(reader, path)
        return (
            df.mapInArrow(count_rows, df.schema)
            if path.endswith("/permits.parquet")
            else df
        )

    monkeypatch.setattr(DataFrameReader, "parquet", read_parquet_with_counter)
    JOBS[job](spark, tables.folder).write.format("noop").mode("append").save()
    assert len(tables.permits) <= rows_read.value <= most * len(tables.permits)


@pytest.mark.parametrize(
    "job, expected",
    [
        ("feature_centroids", "ReadSchema: struct<src_ord:bigint,geometry:string>"),
        (
            "permit_shapes",
            "ReadSchema: struct<permit_id:string,hva_skey:bigint,road_section_guid:binary>",
        ),
        ("geometry_scan", "PushedFilters: [IsNotNull(geometry)]"),
    ],
)
def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, data_dir, job, expected
):
    assert expected in explain_plan(JOBS[job](spark, data_dir))


def test_wkt_is_parsed_once_when_geometry_is_reused(spark, data_dir):
    assert (
        explain_plan(
            JOBS["geometry_validity_report"](spark, data_dir).where("NOT is_valid")
        ).count("regexp_extract_all")
        == 1
    )


# These jobs require a manifest, or report on columns rather than rows.
NON_EMPTY_JOBS = {"replicate_geometry", "geometry_scan", "source_column_profile"}


def test_concurrent_jobs_return_empty_results_for_empty_tables(spark, tmp_path):
    input_dir = make_tables(tmp_path).folder
    job_names = sorted(JOBS.keys() - NON_EMPTY_JOBS)

    def run_job(name):
        return JOBS[name](spark, input_dir).collect()

    results = workspace.run_concurrently(
        spark, *[partial(run_job, name) for name in job_names], at_once=6
    )
    assert dict(zip(job_names, results)) == {name: [] for name in job_names}
