"""CSV files land as text exactly as written, and their profile equals that of the rows."""

import csv

import pytest

from tradelens.plans import build
from tradelens.schemas import RAW_SCHEMAS
from tradelens.sources.raw import MissingInputError

# Made up for the test: values that a CSV reader could change.
ODD = ["plain", "", " ", "  both ends\t", "a,b", 'say "hi"', '"', '""', "back\\slash\\", '\\"', "two\nlines", "cr\r\nlf", "last\r",
       "\nfirst", "#not a comment", "çéß 🙂", "NULL", "N/A", "x" * 200_000, "'", ";", "a\\,b", "\\"]


@pytest.fixture
def folder(tmp_path):
    for name, schema in RAW_SCHEMAS.items():
        rows = [[f"k{i}", *[value] * (len(schema) - 1)] for i, value in enumerate(ODD)] if name == "order_reviews" else []
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows([schema.names, *rows, *rows[:3]])
    return tmp_path


def test_values_survive_unchanged(spark, folder):
    got = {(r["table_name"], r["column_name"]): tuple(r[2:]) for r in build.ingest_csv_files(spark, str(folder)).collect()}
    assert len(got) == sum(len(s) for s in RAW_SCHEMAS.values())
    values = ODD + ODD[:3]
    filled = sum(v != "" for v in values)
    assert got["order_reviews", "review_comment_title"] == (len(values), filled, sum(map(len, values)))
    assert got["order_reviews", "review_score"] == (len(values), filled, None)
    assert got["customers", "customer_city"] == (0, 0, 0)
    bronze = build.Warehouse(spark, str(folder)).read("bronze", "order_reviews")
    assert {t for _, t in bronze.dtypes} == {"string"}
    landed = {r["review_id"]: r["review_comment_message"] or "" for r in bronze.collect()}
    assert landed == {f"k{i}": v for i, v in enumerate(ODD)}


def test_a_given_path_is_used_and_a_missing_file_or_column_stops_the_job(spark, folder):
    other = folder / "elsewhere.csv"
    (folder / "sellers.csv").rename(other)
    with pytest.raises(MissingInputError, match="sellers"):
        build.ingest_csv_files(spark, str(folder))
    assert build.ingest_csv_files(spark, str(folder), {"sellers": str(other)}).count() > 0
    other.write_text("seller_id,seller_city\n1,Recife\n")
    with pytest.raises(MissingInputError, match="seller_state"):
        build.ingest_csv_files(spark, str(folder), {"sellers": str(other)})
