"""Landing folders, export versions, archives and place names, on small made-up inputs."""

from __future__ import annotations

import csv
import zipfile
from decimal import Decimal

import pytest

from tillroll.plans import geography, pipeline, reports, reviews
from tillroll.plans.staging import load_item_versions
from tillroll.sources.archives import unpack_archives
from tillroll.sources import landing
from tillroll.sources.landing import discover_datasets
from tillroll.sources.raw import RAW_DATASETS, read_dataset


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


def test_datasets_of_a_landing_folder(spark, tmp_path):
    files = {
        "a-1.csv": 'x,"y, z",x\n1,"two\nlines, ""quoted""",3\n\n4,5,6\n'.encode(), "a-2.csv": b"w,x\r\n1,2\r\n", "a-b-1.csv": "é\n".encode(),
        "a-b-2.csv": b"", "zero-1.csv": b"", "zero-2.csv": b"", "bad-1.csv": b"h\n1\n", "bad-2.csv": b"h\n\xff\n", "n-1.txt": b"x", "solo.csv": b"k\nv\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "below.csv").mkdir()
    (tmp_path / "below.csv" / "c-1.csv").write_text("h\n1\n")
    assert rows(discover_datasets(spark, str(tmp_path))) == [
        ("a", "ok", 3, 3), ("a-b", "ok", 0, 1), ("bad", "unreadable", None, None), ("solo", "ok", 1, 1), ("zero", "empty", None, None)]
    (tmp_path / "nothing").mkdir()
    assert discover_datasets(spark, str(tmp_path / "nothing")).count() == 0


def test_large_files_are_counted_in_blocks(spark, tmp_path):
    """Made-up rows whose quoted values hold line ends, quotes and commas."""
    with open(tmp_path / "a-1.csv", "w", newline="") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(["id", "text"])
        writer.writerows([i, ("x\n" * (i % 7) + f'say "{i}",\n\n"' if i % 3 else 'plain')] for i in range(3000))
    (tmp_path / "b-1.csv").write_bytes(b'k,v\r1,2\r3,4\r')
    (tmp_path / "c-1.csv").write_bytes(b'k,v\n5" pipe,1\n"a"b,2\n"",3\n')
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1000")
    try:
        assert len(landing.block_counts(spark, [f"{tmp_path}/a-1.csv"])) > 20
        assert rows(discover_datasets(spark, str(tmp_path))) == [("a", "ok", 3000, 2), ("b", "ok", 2, 2), ("c", "ok", 3, 2)]
    finally:
        spark.conf.set(setting, before)


def test_lines_of_mixed_versions(spark):
    old = spark.createDataFrame([("o", 2, "p", "s", "1.50", "1"), ("o", 2, "p", "s", "1.5", "1")],
                                "`Order ID` string, order_item_id int, product_id string, `Seller-ID` string, price string, ` Freight value` string")
    new = spark.createDataFrame([("web", "1", "2", "2021-01-02", "s", "NA", 1, "o"), ("app", "1", "2", "2021-01-02", "s", "NA", 1, "o")],
                                "channel string, freight_value string, price string, shipping_limit_date string, seller_id string, "
                                "product_id string, order_item_id int, order_id string")
    late = ("o", "s", None, "2021-01-02", Decimal("2.00"), Decimal("1.00"))
    assert rows(load_item_versions([old, new])) == sorted([("o", "s", "p", None, Decimal("1.50"), Decimal("1.00")), late, late], key=str)
    with pytest.raises(ValueError, match=r"order_id \(extract 1\), price \(extract 1\), seller_id \(extract 2\)"):
        load_item_versions([old.drop("Order ID", "price"), new.drop("seller_id", "shipping_limit_date")])


def test_archives_become_raw_tables(spark, tmp_path, sf_small):
    tables = {name: spark.read.parquet(f"{sf_small}/{name}.parquet") for name in RAW_DATASETS}
    for name, df in tables.items():
        whole = df.toPandas().astype(object)
        for part, some in enumerate((whole.iloc[:7], whole.iloc[7:])):
            text = some.map(lambda v: "" if v is None or v != v else str(int(v) if isinstance(v, float) and v.is_integer() else v))
            with zipfile.ZipFile(tmp_path / f"{name}-{part}.zip", "w") as archive:
                archive.writestr(f"in/{name}.csv", text.to_csv(index=False))
    found = unpack_archives(spark, f"{tmp_path}/*.zip", str(tmp_path / "raw"))
    assert found == list(RAW_DATASETS)
    assert {r.dataset: r.row_count for r in pipeline.ingest_raw(spark, str(tmp_path / "raw")).collect()} == {
        name: df.count() for name, df in tables.items()}
    for name in found:
        one, two = read_dataset(spark, str(tmp_path / "raw"), name), read_dataset(spark, sf_small, name)
        assert one.schema == two.schema and one.exceptAll(two).isEmpty()


def test_spellings_of_a_city(spark):
    place = lambda table, cities: {table: spark.createDataFrame(
        [(str(i), *c) for i, c in enumerate(cities)], "id string, " + ", ".join(f"{c} string" for c in geography.PLACES[table]))}
    raw = (place("shop_customers", [("SÃO  PAULO", "sp"), (" são paulo", "SP"), ("Sao Paulo", "SP"), ("Sao-Paulo", "SP"), ("Sao-Paulo", None), (None, "SP"), (" ", "SP")])
           | place("shop_sellers", [("São Paulo", "SP"), ("Embu", "SP")]) | place("geolocation", [("Sao-Paulo", "SP"), ("Embú", "SP")]))
    found = {(r.state, r.city): (r.canonical_city, r.row_count) for r in geography.harmonize_city_names(raw).collect()}
    assert found == {
        ("SP", "São  Paulo"): ("Sao-Paulo", 1), ("SP", "São Paulo"): ("Sao-Paulo", 1), ("SP", "Sao Paulo"): ("Sao-Paulo", 1),
        ("SP", "Sao-Paulo"): ("Sao-Paulo", 2), ("SP", "SãO Paulo"): ("Sao-Paulo", 1), (None, "Sao-Paulo"): ("Sao-Paulo", 1),
        ("SP", "Embu"): ("Embu", 1), ("SP", "Embú"): ("Embu", 1)}


def test_words_of_bad_reviews(spark):
    review = lambda i, score, text: (str(i), score, text)
    reviews_ = lambda *some: spark.createDataFrame(list(some), "review_id string, review_score long, review_comment_message string")
    found = reviews.review_complaint_terms(reviews_(
        review(1, 1, "Late, LATE! été"), review(1, 1, "Late, LATE! été"), review(2, 5, "late_2 ́x"), review(3, 4, "..."), review(4, None, "late")))
    assert {tuple(r)[:4] for r in found.collect()} == {("late", 2, 1, 0.5), ("été", 1, 1, 1.0), ("2", 1, 0, 0.0), ("x", 1, 0, 0.0)}
    assert {r.term: round(r.lift, 6) for r in found.collect()}["late"] == 1.5
    assert [r.lift for r in reviews.review_complaint_terms(reviews_(review(1, 5, "good"))).collect()] == [None]


def test_prices_that_return_start_a_new_period(spark):
    class Shop:
        item_lines = spark.sql("""SELECT 'm' AS merchant_id, 'p' AS product_id, CAST(price AS decimal(14,2)) AS price,
            CAST(concat('2021-01-0', day) AS timestamp_ntz) AS order_purchase_timestamp
            FROM VALUES (1, 5), (1, 7), (2, 5), (3, 6), (4, 5), (NULL, 9) AS t(day, price)""")

    found = rows(reports.product_price_history(Shop), "period_no", "price", "valid_from", "valid_to", "lines")
    assert [(n, int(p), a.day, b and b.day, lines) for n, p, a, b, lines in found] == [(1, 5, 1, 3, 3), (2, 6, 3, 4, 1), (3, 5, 4, None, 1)]
