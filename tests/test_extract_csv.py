"""Reading the extract as delivered: Latin-1 CSV, columns bound by header name."""

import glob
import os
import random

import pytest
from helpers import sorted_rows
from fixtures import EDGE_ROWS, make_extract

from supplystar import model
from supplystar.sources.extract import read_extract_csv


def write_latin1(extract, path, names, header=True):
    extract.select(*names).coalesce(1).write.mode("overwrite").option("header", header).option(
        "encoding", "ISO-8859-1").option("escape", '"').option("nullValue", "").option("emptyValue", "").option(
        "ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)


def test_shuffled_header_and_accents_read_back_exactly(spark, scratch_dir):
    rows = [dict(r) for r in EDGE_ROWS]
    rows[0].update(order_city="  Cité, \"Nord\" ", customer_street="5, rue d'Été")
    extract = make_extract(spark, rows)
    names = [n for n, _ in model.EXTRACT_COLUMNS]
    random.Random(1).shuffle(names)
    write_latin1(extract, scratch_dir, names)
    assert sorted_rows(read_extract_csv(spark, scratch_dir)) == sorted_rows(extract)


def test_line_numbers_follow_file_order_without_a_position_column(spark, scratch_dir):
    extract = make_extract(spark, EDGE_ROWS * 3)
    names = [n for n, _ in model.EXTRACT_COLUMNS if n != model.ORDER_COLUMN]
    write_latin1(extract.orderBy(model.ORDER_COLUMN), scratch_dir, names)
    back = read_extract_csv(spark, scratch_dir)
    got = [r.order_item_id for r in back.orderBy(model.ORDER_COLUMN).collect()]
    assert [r.source_row for r in back.orderBy(model.ORDER_COLUMN).collect()] == list(range(1, 16))
    assert got == [r["order_item_id"] for r in EDGE_ROWS] * 3


def test_a_line_with_missing_fields_fails_the_read(spark, scratch_dir):
    extract = make_extract(spark, EDGE_ROWS)
    names = [n for n, _ in model.EXTRACT_COLUMNS]
    write_latin1(extract, f"{scratch_dir}/good", names)
    local = scratch_dir.removeprefix("file:")
    part = glob.glob(os.path.join(local, "good", "part-*.csv"))[0]
    lines = open(part, encoding="latin-1").read().splitlines()
    # A made-up broken line: the third line of the file cut after ten fields.
    lines[2] = ",".join(lines[2].split(",")[:10])
    os.makedirs(f"{local}/bad")
    with open(f"{local}/bad/part-0.csv", "w", encoding="latin-1") as f:
        f.write("\n".join(lines) + "\n")
    with pytest.raises(Exception):
        read_extract_csv(spark, f"{scratch_dir}/bad").collect()
    with pytest.raises(Exception):
        read_extract_csv(spark, f"{scratch_dir}/bad").select("order_id").collect()


# Made-up addresses with line breaks and quotes in odd places.
STREETS = ["1 Elm\r\nRoad", 'a "b"\nc', '"\n"', "\n\nx", 'plain', "ends\n", None, '5", Rue\n,"']


@pytest.mark.parametrize("positions", [True, False])
def test_line_breaks_in_fields_are_read_by_many_tasks(spark, scratch_dir, positions):
    rows = [{**EDGE_ROWS[0], "source_row": i + 1, "order_item_id": i, "customer_street": STREETS[i * 7 % 8]} for i in range(400)]
    extract = make_extract(spark, rows)
    names = [n for n, _ in model.EXTRACT_COLUMNS if positions or n != model.ORDER_COLUMN]
    write_latin1(extract.orderBy(model.ORDER_COLUMN), scratch_dir, names)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        assert len(spark.read.text(scratch_dir).inputFiles()) == 1 and spark.read.text(scratch_dir).rdd.getNumPartitions() > 10
        assert sorted_rows(read_extract_csv(spark, scratch_dir)) == sorted_rows(extract)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_a_short_record_among_line_breaks_fails_the_read(spark, scratch_dir):
    os.makedirs(scratch_dir.removeprefix("file:"))
    with open(f"{scratch_dir.removeprefix('file:')}/one.csv", "w") as f:
        f.write('order_id,customer_street,sales\n1,"a\nb",2.5\n2,"c\nd"\n')
    with pytest.raises(Exception):
        read_extract_csv(spark, scratch_dir).select("order_id").collect()
