"""CSV reading and the decimal-comma leaderboard file."""

import glob

import pytest

from vitrina.sources.files import read_csv, write_metrics_csv


def test_read_csv_keeps_ids_as_text_and_words_for_missing_values(spark, scratch):
    path = f"{scratch}/in.csv"
    with open(path, "w") as fh:
        fh.write('article_id,prod_name,price\n0108775015,"Strap ""top""",0.5\n108775044,NA,\n')
    df = read_csv(spark, path, "article_id string, prod_name string, price double")
    rows = sorted(map(tuple, df.collect()))
    assert rows == [("0108775015", 'Strap "top"', 0.5), ("108775044", "NA", None)]
    assert read_csv(spark, path, "article_id string, prod_name string, price double", ["price"]).columns == ["price"]


@pytest.mark.parametrize("breaks", [[], ["two\nlines", "\r\n", "a\rb", '"\n"']])
def test_csv_values_come_back_unchanged(spark, scratch, breaks):
    """Made-up values, with and without line breaks; the latter are read by several tasks."""
    values = [None, "", " edge ", "None", "NA", "null", 'say ""', ",", '","', "é", "\\", "#", *breaks]
    field = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    with open(f"{scratch}/in.csv", "w", newline="") as fh:
        fh.write("n,text\n" + "".join(f"{i},{field(v)}\n" for i, v in enumerate(values)))
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/in.csv", "n int, text string").collect())) == list(enumerate(values))


@pytest.mark.parametrize("row", ["2022-13-01,1", "2022-01-01,300", "2022-01-01,x"])
def test_csv_value_of_another_type_fails(spark, scratch, row):
    with open(f"{scratch}/in.csv", "w") as fh:
        fh.write(f"t_dat,sales_channel_id\n{row}\n")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        read_csv(spark, f"{scratch}/in.csv", "t_dat date, sales_channel_id tinyint").collect()


def test_leaderboard_csv_uses_decimal_commas_and_quotes(spark, scratch):
    board = spark.createDataFrame([("hybrid", 0.00315, 2.27, 0)], "model string, map_at_12 double, coverage_pct double, cold_start bigint")
    write_metrics_csv(board, f"{scratch}/board")
    [part] = glob.glob(f"{scratch}/board/part-*.csv")
    lines = open(part).read().splitlines()
    assert lines[0] == '"model","map_at_12","coverage_pct","cold_start"'
    assert lines[1] == '"hybrid","0,00315","2,27","0"'
