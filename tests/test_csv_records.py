"""CSV files cut into chunks give the records that one task reads."""

import csv
import io
import random

import pytest

from marketlens.schema import EXTRACT_SCHEMAS
from marketlens.sources.csv import load_csv
from marketlens.sources.csv_records import read_records

CHUNK = "spark.sql.files.maxPartitionBytes"


@pytest.fixture(params=["64b", "1000b", "128m"])
def chunk_size(request, spark):
    before = spark.conf.get(CHUNK)
    spark.conf.set(CHUNK, request.param)
    yield request.param
    spark.conf.set(CHUNK, before)


def written(rows, end="\n"):
    text = io.StringIO()
    csv.writer(text, lineterminator=end).writerows(rows)
    return text.getvalue()


def test_chunks_give_the_records_of_the_whole_file(spark, chunk_size, tmp_path):
    rng = random.Random(3)
    pieces = ["a", "é", '"', "\n", "\n\n", ",", " ", "long text " * 30, '",\n"']
    files = {f"f{i}": [["id", "text"]] + [[f"{i}-{j}", "".join(rng.choices(pieces, k=rng.randint(0, 6)))]
                                          for j in range(60)] for i in range(3)}
    for i, (name, rows) in enumerate(files.items()):
        (tmp_path / f"{name}.csv").write_text(written(rows, "\r\n" if i == 1 else "\n"), encoding="utf-8", newline="")
    found = read_records(spark, str(tmp_path)).collect()
    for name, rows in files.items():
        own = [r for r in found if f"/{name}.csv" in r["file"]]
        assert [next(csv.reader(io.StringIO(r["record"], newline=""))) for r in own if r["header"]] == [rows[0]]
        assert sorted(next(csv.reader(io.StringIO(r["record"], newline=""))) for r in own if not r["header"]) == sorted(rows[1:])


def test_reviews_load_alike_in_chunks_and_as_a_whole(spark, chunk_size, tmp_path):
    names = EXTRACT_SCHEMAS["order_reviews"].names
    columns = [names[2], *names[:2], *names[3:]]
    # Invented reviews; two rows are broken on purpose.
    rows = [[str(i % 6), f"r{i}", f"o{i}", "", 'Said "no",\nthen yes' * (i % 4), "2024-01-02 00:00:00", ""] for i in range(200)]
    rows += [["x", "bad", "o1", "", "", "", ""], ["5", "short"]]
    (tmp_path / "a.csv").write_text(written([columns, *rows[:90]]) + "\n\n")
    (tmp_path / "b.csv").write_text(written([columns, *rows[90:]]))
    got = {r["review_id"]: r for r in load_csv(spark, "order_reviews", str(tmp_path)).collect()}
    assert len(got) == 202 and {k for k, r in got.items() if r["reject_reason"]} == {"bad", "short"}
    for i in range(200):
        row = got[f"r{i}"]
        assert (row["review_score"], row["order_id"], row["review_comment_message"] or "") == (i % 6, f"o{i}", rows[i][4])
        assert str(row["review_creation_date"]) == "2024-01-02 00:00:00" and row["review_answer_timestamp"] is None


def test_files_with_other_headers_are_refused(spark, tmp_path):
    names = EXTRACT_SCHEMAS["order_reviews"].names
    (tmp_path / "a.csv").write_text(written([names]))
    (tmp_path / "b.csv").write_text(written([names[::-1]]))
    with pytest.raises(Exception, match="header differs"):
        load_csv(spark, "order_reviews", str(tmp_path)).collect()


def test_unclosed_quote_and_empty_files(spark, chunk_size, tmp_path):
    (tmp_path / "a.csv").write_text('id\n1\n"2\n' + "3\n" * 100)
    (tmp_path / "b.csv").write_text("")
    found = [r["record"] for r in read_records(spark, str(tmp_path)).collect()]
    assert sorted(found) == ['"2\n' + "3\n" * 99 + "3", "1", "id"]
