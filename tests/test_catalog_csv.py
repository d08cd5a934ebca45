import os
import tempfile

from stratus.operators import apps
from stratus.sources.catalog_csv import read_catalog_csv
from tests.test_plans import plan_text

# Made-up catalog export: padded names, a quoted comma, a quoted line break and a short row.
CSV_A = '''App,Category,Rating,Reviews,Size,Installs,Type,Price,Content Rating,Genres,Last Updated,Current Ver,Android Ver
 Alpha ,game,4.1,"1,000",1M,"10,000+",Free,0,Everyone,Arcade,"Jan 1, 2018",1.0,4.0
"Beta
Two",TOOLS,NaN,3.0M,2M,100+,Paid,$1.99,Teen,Tools,"Feb 2, 2018",2.0,5.0
Gamma,SOCIAL,5
'''
CSV_B = '''App,Category,Rating,Reviews,Size,Installs,Type,Price,Content Rating,Genres,Last Updated,Current Ver,Android Ver
Alpha,GAME,3.0,5,1M,"50,000+",Free,0,Everyone,Arcade,"Jan 1, 2018",1.0,4.0
'''


def test_reads_csv_exports_into_catalog_lines(spark):
    folder = tempfile.mkdtemp(prefix="catalog-csv-")
    for name, text in (("a.csv", CSV_A), ("b.csv", CSV_B)):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
    lines = read_catalog_csv(spark, folder)
    rows = sorted(lines.collect(), key=lambda r: r.row_seq)
    assert [r.row_seq for r in rows] == [1, 2, 3, 4]
    assert [r.line_no for r in rows] == [2, 3, 4, 2]
    assert rows[1].app == "Beta\nTwo" and rows[0].reviews == "1,000"
    assert rows[2].installs is None and rows[2].rating == "5"
    raw = {r.app: r for r in apps.raw_app_rows(lines).collect()}
    assert set(raw) == {"Alpha", "Beta\nTwo", "Gamma"}
    assert raw["Alpha"].installs == 10000 and raw["Alpha"].category == "GAME"
    assert raw["Beta\nTwo"].reviews == 30 and raw["Beta\nTwo"].price == 1.99


def test_lines_are_numbered_without_sorting_them(spark, tmp_path):
    (tmp_path / "a.csv").write_text(CSV_A, encoding="utf-8")
    text = plan_text(read_catalog_csv(spark, str(tmp_path)), "extended")
    assert "row_number" not in text and "min(_pos" in text


def test_missing_path_gives_no_rows(spark):
    assert read_catalog_csv(spark, os.path.join(tempfile.mkdtemp(), "absent")).count() == 0
