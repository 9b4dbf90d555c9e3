"""Operators checked against brute-force versions on small frames the tests build (with odd rows)."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from quarry.operators import changes, cleaning, matrices, quality, windows


def test_ordered_lag_across_many_slices(spark):
    rng = random.Random(7)
    # one hot key with most rows, a few small keys, a NULL key, repeated rows and NULL values
    rows = [("hot", rng.randint(0, 50), rng.choice([None, 1, 2, 3, 5, 8])) for _ in range(3000)]
    rows += [(k, rng.randint(0, 50), rng.randint(0, 9)) for k in ("a", "b", None) for _ in range(40)]
    rows += rows[:25]
    df = spark.createDataFrame(rows, "k string, o bigint, v bigint")
    got = windows.ordered_lag(df, ["k"], ["o", "v"], "v", "prev", slices=23).collect()
    expected = []
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], -1 if r[2] is None else r[2]))
        expected += [(r[0], r[1], r[2], seq[i - 1][2] if i else None) for i, r in enumerate(seq)]
    norm = lambda xs: sorted(xs, key=lambda r: tuple((x is None, x) for x in r))
    assert norm([tuple(r) for r in got]) == norm(expected)


def test_rank_within_matches_sql_rank(spark):
    rows = [(g, p) for g in (1, 2) for p in (None, 5, 5, 3, None, 9, 1)] + [(3, None)]
    df = spark.createDataFrame(rows, "g bigint, p bigint")
    ranked = windows.rank_within(df, ["g"], "p", "r").collect()
    df.createOrReplaceTempView("ranks_input")
    sql = spark.sql("select g, p, rank() over (partition by g order by p desc nulls first) as r from ranks_input").collect()
    key = lambda r: (r[0], -1 if r[1] is None else r[1], r[2])
    assert sorted(map(tuple, ranked), key=key) == sorted(map(tuple, sql), key=key)


def _brute_reprice(price, raises):
    if price is None:
        return None, False
    p = Decimal(price)
    for _ in range(raises):
        p = (p * Decimal("1.10")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        if abs(p) > Decimal("99999999.99"):
            return None, True
    return p, False


@pytest.mark.parametrize("sales", [0, 9, 10, 19, 20, 35, 2500])
def test_reprice_matches_step_by_step_rounding(spark, sales):
    books = spark.createDataFrame(
        [(1, Decimal("10.05")), (2, None), (3, Decimal("0.04")), (4, Decimal("99999.99")), (5, Decimal("0.05"))],
        "book_id bigint, price decimal(10,2)",
    )
    rows = [(i, b) for b in (1, 2, 3, 4, 5) for i in range(sales)]
    sale_df = spark.createDataFrame(rows, "sale_id bigint, book_id bigint") if rows else spark.createDataFrame([], "sale_id bigint, book_id bigint")
    got = {r.book_id: r for r in changes.reprice_by_volume(books, sale_df).collect()}
    for book_id, price in [(1, "10.05"), (2, None), (3, "0.04"), (4, "99999.99"), (5, "0.05")]:
        new, over = _brute_reprice(price, sales // 10)
        assert got[book_id].new_price == new and got[book_id].overflow == over and got[book_id].raises == sales // 10


def test_three_raises_on_10_05(spark):
    books = spark.createDataFrame([(1, Decimal("10.05"))], "book_id bigint, price decimal(10,2)")
    sales = spark.createDataFrame([(i, 1) for i in range(30)], "sale_id bigint, book_id bigint")
    assert changes.reprice_by_volume(books, sales).collect()[0].new_price == Decimal("13.39")


def test_fill_with_min_per_group_and_all_missing(spark):
    df = spark.createDataFrame([("a", None), ("a", 3), ("a", 1), ("b", None), ("b", None)], "g string, v bigint")
    key = lambda r: tuple((x is None, x) for x in r)
    got = sorted((tuple(r) for r in cleaning.fill_with_min(df, "v", by=["g"], flag="filled").collect()), key=key)
    expected = [("a", 1, True), ("a", 3, False), ("a", 1, False), ("b", None, False), ("b", None, False)]
    assert got == sorted(expected, key=key)


def test_keep_first_treats_null_keys_alike(spark):
    df = spark.createDataFrame([(None, 2), (None, 1), (1, 5), (1, 5)], "k bigint, id bigint")
    got = sorted((tuple(r) for r in cleaning.keep_first(df, ["k"], [F.col("id")]).collect()), key=lambda r: (r[0] is None, r))
    assert got == [(1, 5), (None, 1)]


def test_matrix_round_trips(spark):
    cells = matrices.matrix_range(spark, 6, 4, start=1.0, step=0.5, matrix_id=1).unionByName(
        matrices.matrix_range(spark, 3, 4, start=-2.0, step=1 / 3, matrix_id=2)
    )
    twice = matrices.transpose(matrices.transpose(cells))
    assert twice.exceptAll(cells).count() == 0 and cells.exceptAll(twice).count() == 0
    reshaped, misfits = matrices.reshape(cells, 3)
    assert misfits.count() == 0
    back, _ = matrices.reshape(reshaped, 4)
    assert back.exceptAll(cells).count() == 0
    parts, bad = matrices.split(cells, 3, axis=0)
    assert [r.matrix_id for r in bad.collect()] == []
    assert parts.filter("matrix_id = 1").groupBy("part").count().count() == 3
    lines = matrices.to_lines(cells, " ")
    assert matrices.from_lines(lines, " ").exceptAll(cells).count() == 0
    _, odd_split = matrices.split(cells, 4, axis=0)
    assert sorted(r.matrix_id for r in odd_split.collect()) == [1, 2]


def test_axis_std_ddof(spark):
    cells = matrices.matrix_range(spark, 1, 3, start=1.0, step=1.0)
    pop = matrices.axis_std(cells, axis=1, ddof=0).collect()[0].std
    samp = matrices.axis_std(cells, axis=1, ddof=1).collect()[0].std
    none = matrices.axis_std(cells, axis=1, ddof=3).collect()[0].std
    assert abs(pop - (2 / 3) ** 0.5) < 1e-12 and abs(samp - 1.0) < 1e-12 and none is None


def test_rule_counts_null_fails(spark):
    df = spark.createDataFrame([(None, 1.0), (0, 1.0), (5, None), (5, 2.0)], "price bigint, lat double")
    counts = {r.rule_name: (r.failed_rows, r.passed_rows) for r in quality.rule_counts(
        df, {"p": F.col("price") > 0, "l": F.col("lat").isNotNull()}).collect()}
    assert counts == {"p": (2, 2), "l": (1, 3), "any": (3, 1)}


def test_gate_raises_and_writes_nothing(spark, scratch):
    from quarry.plans.listing_etl import publish_if_valid

    df = spark.createDataFrame([(1, None), (2, 3)], "id bigint, price bigint")
    with pytest.raises(quality.ConstraintViolation) as closed:
        publish_if_valid(df, f"{scratch}/out", {"price_not_null": F.col("price").isNotNull()})
    assert closed.value.failed == ["price_not_null", "all"]
    import os

    assert not os.path.exists(f"{scratch}/out")


def test_sql_functions_match_the_jobs(spark, sf001):
    from quarry.plans import bookstore
    from quarry.plans.sql_functions import register_bookstore_functions

    register_bookstore_functions(spark, sf001)
    by_job = {r.genre_id: r.avg_price for r in bookstore.genre_average_price(spark, sf001).collect()}
    for genre_id, expected in by_job.items():
        assert spark.sql(f"select avg_price_by_genre({genre_id})").first()[0] == expected
    top = [r.book_id for r in bookstore.top_books_by_genre_revenue(spark, sf001, 2, 4).orderBy("rank").collect()]
    assert [r.book_id for r in spark.sql("select * from top_n_books_by_genre(2, 4)").collect()] == top


def test_join_helpers(spark):
    from quarry.operators import joins

    a = spark.createDataFrame([(1, 10), (2, 20), (None, 30)], "k bigint, v bigint")
    b = spark.createDataFrame([(2, 5), (3, 6)], "k bigint, w bigint")
    assert sorted(r.k for r in joins.semi_join(a, b, ["k"]).collect()) == [2]
    aligned = {r.k: (r.v, r.w) for r in joins.align_aggregates(a.dropna(), b, ["k"]).collect()}
    assert aligned == {1: (10, None), 2: (20, 5), 3: (None, 6)}
    counted = {r.k: r.n for r in joins.with_related_count(a.dropna(), b.union(b), "k", "n").collect()}
    assert counted == {1: 0, 2: 2}


def test_approx_quantiles_stay_within_rank_error(spark):
    from quarry.operators import aggregates

    rng = random.Random(3)
    # a hot group holding most rows, a small one, a single-row one, repeated values
    rows = [("hot", rng.randint(-50, 10_000)) for _ in range(20_000)] + [("small", v) for v in (5, 5, 5, 9, 1)] + [("one", 42)]
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = aggregates.approx_quantiles_by(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()
    for r in got:
        values = sorted(v for g, v in rows if g == r.g)
        n = len(values)
        assert r.v_count == n and r._q == sorted(r._q)
        for p, q in zip((0.25, 0.5, 0.75), r._q):
            positions = [i + 1 for i, v in enumerate(values) if v == q]
            assert positions and min(abs(pos - p * n) for pos in positions) <= 0.01 * n + 1


def test_validation_log_appends_one_row_per_run(spark, sf001, scratch):
    from quarry.plans import listing_etl

    listing_etl.listing_validation_log(spark, sf001, run_at="2024-01-01 00:00:00", log_dir=f"{scratch}/log")
    log = listing_etl.listing_validation_log(spark, sf001, run_at="2024-01-02 00:00:00", log_dir=f"{scratch}/log")
    rows = sorted(log.collect(), key=lambda r: r.logged_at)
    assert len(rows) == 2 and rows[0].error_rows == rows[1].error_rows
    assert rows[0].status == ("Success" if rows[0].error_rows == 0 else "Validation failed")


def test_exact_medians_of_even_odd_and_empty_groups(spark):
    from quarry.operators import matrices

    groups = {1: [5.0, 1.0, 9.0], 2: [4.0, 1.0, 1.0, 3.0], 3: [None], None: [2.0], 4: [7.0] * 500 + [8.0] * 500}
    cells = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "matrix_id long, value double")
    got = {r.matrix_id: r.median for r in matrices.totals(cells).collect()}
    assert got == {1: 5.0, 2: 2.0, 3: None, None: 2.0, 4: 7.5}
