"""CSV files as job inputs: exact text, misfit lines, and jobs that start from them."""

import datetime
import os

import pytest

from cohortlab.plans import jobs, mortality
from cohortlab.sources import io, tables

# Made-up texts that a careless reader splits, merges or trims.
TEXTS = ['a, "b" \\ c', "line\nbreak", "\r\nboth\r", " outer ", '"', '""', "\\", '\\"', "é 漢 😀", ",", "", None, "#", "NaN", "x" * 5000, "'", '",\n"', "null"]


@pytest.mark.parametrize("header", [True, False])
def test_text_comes_back_exactly(spark, tmp_out, header):
    day = datetime.date(2001, 2, 3)
    rows = [(i, t, t, day if i % 3 else None, [1.5, None, float("nan"), -1e300][i % 4]) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows * 2, io.schemas.EVENTS_FILE).repartition(3)
    io.write_csv(df, tmp_out, header)
    clean = lambda v: None if v == "" or v != v else v
    got = sorted(map(tuple, io.read_events(spark, tmp_out, header).collect()), key=lambda r: r[0])
    assert got == sorted((tuple(map(clean, r)) for r in rows * 2), key=lambda r: r[0])


def test_large_tables_become_many_files(spark, tmp_out, monkeypatch):
    monkeypatch.setattr(io, "CSV_FILE_ROWS", 10)
    io.write_csv(spark.range(95).selectExpr("id idx", "'a,\n' || id event_id").coalesce(1), tmp_out)
    assert len([f for f in os.listdir(tmp_out) if f.endswith(".csv")]) == 10
    assert sorted(map(tuple, io.read_vocabulary(spark, tmp_out).collect())) == [(i, f"a,\n{i}") for i in range(95)]


def test_lines_that_do_not_fit_are_set_aside(spark, tmp_path):
    """Made-up lines with missing and extra fields, and fields of a wrong type."""
    lines = ["patient_id,death_date,label", "1,2001-02-03,1", "two,2001-02-03,1", "3,2001-02-30,1", "4,2001-02-03", "5,2001-02-03,1,9", "6,03.02.2001,1", "7,,", '8,"2001-02-03","0"']
    (tmp_path / "deaths.csv").write_text("\n".join(lines) + "\n")
    rows = io.read_csv(spark, str(tmp_path / "deaths.csv"), io.OUTCOMES_FILE).collect()
    assert [r["patient_id"] for r in rows if r["misfit"] is None] == [1, 7, 8]
    assert [r["misfit"].strip() for r in rows if r["misfit"] is not None] == lines[2:7]
    # Which rows fit doesn't depend on the columns that are asked for.
    assert io.read_outcomes(spark, str(tmp_path), header=True).select("label").count() == 3


def test_jobs_give_the_same_from_csv_and_parquet(spark, sf0001, tmp_path):
    files, imported = str(tmp_path / "csv"), str(tmp_path / "tables")
    for name, schema in io.CSV_TABLES.items():
        io.write_csv(tables.read_table(spark, sf0001, name).select(*schema.names), os.path.join(files, f"{name}.csv"))
    events = jobs.run_csv_source_import(spark, files, imported)
    assert events.count() == tables.events(spark, sf0001).count()
    assert spark.read.parquet(os.path.join(imported, "patient_events_misfits")).count() == 0
    for query in (mortality.heart_feature_etl, mortality.heart_cohort_statistics):
        assert sorted(map(str, query(spark, imported).collect())) == sorted(map(str, query(spark, sf0001).collect()))
