"""Product revenue reads the sales once. All sales are made up for the test."""

from tessera.plans import metrics


def test_top_products_come_from_stored_revenue(spark):
    sales = spark.createDataFrame(
        [(2023, 1, "a", "north", 99.0), (2024, 1, "a", "north", 1.0), (2024, 1, "a", None, 2.0), (2024, 1, "a", "north", 4.0),
         (2024, 2, "b", "south", 9.0), (2024, 3, "c", "south", 3.0)],
        "sale_year int, product_key bigint, product_name string, region_name string, amount double")
    want = {(1, 2, "b", 9.0, "south", 9.0), (2, 1, "a", 7.0, "north", 5.0), (2, 1, "a", 7.0, None, 2.0)}
    for year in (None, 2024):
        found = metrics.top_products_by_region(sales, year, k=2)
        assert set(map(tuple, found.collect())) == want
        assert found.inputFiles() and all("product_revenue" in path for path in found.inputFiles())
