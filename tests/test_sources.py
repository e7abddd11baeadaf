"""Readers: declared schemas, the register's CSV edition and landed JSON bodies (made-up files)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import AnalysisException

from gridspark.sinks.ingest import load_register_csv, read_register_rejects
from gridspark.sinks.responses import load_readings_json, read_response_rejects
from gridspark.sources import schemas
from gridspark.sources.register import CSV_HEADERS, read_register_csv
from gridspark.sources.tables import read_fuel_readings, read_landed_json
from gridspark.plans import generation as gen_plans


def test_register_csv_edition(spark, tmp_path):
    headers = list(CSV_HEADERS) + ["Planning Authority"]
    row = ["7", "Acme, Ltd", "Line one\nline two", "Wind Onshore", "", "12.5", "2.5", "5", "100", "Operational",
           "Shire", "North", "England", "AB1 2CD", "400000", "300000", "05/03/2011", "Council"]
    text = ",".join(f'"{h}"' for h in headers) + "\n" + ",".join('"' + v.replace('"', '""') + '"' for v in row) + "\n"
    path = tmp_path / "repd.csv"
    path.write_text(text)
    df = read_register_csv(spark, str(path))
    assert df.schema == schemas.SITE_REGISTER
    r = df.collect()[0]
    assert (r["ref_id"], r["operator_or_applicant"], r["site_name"]) == (7, "Acme, Ltd", "Line one\nline two")
    assert (r["installed_capacity_mwelec"], r["no_of_turbines"], r["operational"]) == (12.5, 5, dt.date(2011, 3, 5))
    assert r["chp_enabled"] is None


def test_landed_json_round_trip(spark, sf001, tmp_path):
    rows = [r.asDict() for r in read_fuel_readings(spark, sf001).where("settlementPeriod = 1").collect()]
    for r in rows:
        r["landed_at"] = r["landed_at"].isoformat()
    (tmp_path / "body.json").write_text(json.dumps(rows))
    landed = read_landed_json(spark, str(tmp_path / "body.json"), schemas.FUEL_READINGS)
    assert landed.schema == schemas.FUEL_READINGS
    back = sorted(tuple(r) for r in landed.collect())
    expected = sorted(tuple(r) for r in read_fuel_readings(spark, sf001).where("settlementPeriod = 1").collect())
    assert back == expected
    first = min(r["publishTime"] for r in rows)
    assert gen_plans.scan_generation(landed, first, first).count() == sum(r["publishTime"] == first for r in rows)


def test_register_load_sets_unreadable_rows_aside(spark, tmp_path):
    """Rows made up for the test: a capacity, a date and a whole number that cannot be read."""
    headers = sorted(CSV_HEADERS)  # any order will do
    rows = [{"Ref ID": "1", "Site Name": " Moor ", "Installed Capacity (MWelec)": "1,250.5", "Operational": "05/03/2011"},
            {"Ref ID": "2", "Installed Capacity (MWelec)": "n/a"}, {"Ref ID": "3", "Operational": "31/02/2011"},
            {"Ref ID": "4", "No. of Turbines": "5d"}]
    lines = [headers, *([row.get(h, "") for h in headers] for row in rows)]
    (tmp_path / "register.csv").write_text("".join(",".join(f'"{v}"' for v in line) + "\n" for line in lines))
    out = str(tmp_path / "out")
    [kept] = load_register_csv(spark, str(tmp_path / "register.csv"), out).collect()
    assert (kept["ref_id"], kept["site_name"], kept["installed_capacity_mw"], kept["country"]) == (1, " Moor ", 1250.5, None)
    rejects = read_register_rejects(spark, out).select("ref_id", "reason").collect()
    assert sorted(map(tuple, rejects)) == [(2, "unreadable Installed Capacity (MWelec)"), (3, "unreadable Operational"),
                                           (4, "unreadable No. of Turbines")]


def test_readings_load_goes_past_errors(spark, tmp_path):
    """Responses made up for the test: good and bad readings, an error answer and a cut-off file."""
    good = {"unknown": {"a": [1]}, "generation": None, "fuelType": "WIND", "settlementPeriod": 3, "settlementDate": "2024-06-01",
            "startTime": "2024-06-01T00:00:00Z", "publishTime": "2024-06-01T00:05:00Z", "dataset": "FUELINST"}
    bad = [good | {"publishTime": "2024-06-01 00:05"}, good | {"settlementPeriod": None}, good | {"generation": "many"}, 7]
    (tmp_path / "in").mkdir()
    for name, text in (("a", json.dumps([good, *bad, good])), ("b", '{"error": "quota exceeded"}'), ("c", json.dumps([good])[:-9])):
        (tmp_path / "in" / f"{name}.json").write_text(text)
    out = str(tmp_path / "out")
    rows = load_readings_json(spark, str(tmp_path / "in"), out).collect()
    moment = dt.datetime(2024, 6, 1)
    assert list(map(tuple, rows)) == [("FUELINST", moment.replace(minute=5), moment, moment.date(), 3, "WIND", None)] * 2
    reasons = [r["reason"] for r in read_response_rejects(spark, out).collect()]
    assert sorted(reasons) == ["bad generation", "bad publishTime", "bad publishTime", "not a JSON array", "not a JSON array",
                               "null settlementPeriod"]


def test_register_files_are_read_by_their_own_headers(spark, tmp_path):
    """Editions made up for the test, with their columns in different orders."""
    names = sorted(CSV_HEADERS)
    for number, headers in enumerate((names, names[::-1], names)):
        values = {"Ref ID": str(number), "Site Name": f"site {number}", "Operator (or Applicant)": f"owner, {number}"}
        lines = [headers, [values.get(h, "") for h in headers]]
        (tmp_path / f"edition {number}+.csv").write_text("".join(",".join(f'"{v}"' for v in line) + "\n" for line in lines))
    rows = read_register_csv(spark, str(tmp_path)).select("ref_id", "site_name", "operator_or_applicant").collect()
    assert sorted(map(tuple, rows)) == [(n, f"site {n}", f"owner, {n}") for n in range(3)]
    (tmp_path / "cut.csv").write_text("Ref ID,Site Name\n9,x\n")
    with pytest.raises(AnalysisException):
        read_register_csv(spark, str(tmp_path))
