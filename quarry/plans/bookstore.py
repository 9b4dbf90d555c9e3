"""Bookstore jobs: author and title reports, price ranks and averages, and table changes (repricing, join-date
correction, change audit, volume repricing, sales archiving)."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import changes, topk, windows
from quarry.session import run_dir
from quarry.sources.files import read_back
from quarry.sources.tables import SCHEMAS, conform, path_exists, read_parquet, read_table

SALES = SCHEMAS["bookstore_sales"]


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def prolific_authors(spark: SparkSession, tables_dir: str, more_than: int = 3) -> DataFrame:
    """Authors with more than ``more_than`` books, with their names and book counts."""
    books = _t(spark, tables_dir, "books").filter(F.col("author_id").isNotNull())
    counts = books.groupBy("author_id").agg(F.count(F.lit(1)).alias("books_published"))
    prolific = counts.filter(F.col("books_published") > more_than)
    return prolific.join(_t(spark, tables_dir, "authors"), on="author_id", how="inner").select(
        "author_id", "name", "books_published"
    )


PROLIFIC_AUTHORS_SQL = """
with c as (select author_id, count(*) as books_published from books where author_id is not null group by 1 having count(*) > 3)
select author_id, name, books_published from c join authors using (author_id)
"""


def books_matching_title(spark: SparkSession, tables_dir: str, pattern: str = "the") -> DataFrame:
    """Books whose title matches a regular expression, with author and genre names."""
    books = _t(spark, tables_dir, "books").filter(F.col("title").rlike(pattern))
    return (
        books.join(_t(spark, tables_dir, "authors"), on="author_id", how="inner")
        .join(_t(spark, tables_dir, "genres"), on="genre_id", how="inner")
        .select("book_id", "title", "published_date", "name", "genre_name")
    )


BOOKS_MATCHING_TITLE_SQL = """
select book_id, title, published_date, name, genre_name
from books join authors using (author_id) join genres using (genre_id) where regexp_matches(title, 'the')
"""


def book_price_rank_in_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank books by price, highest first (NULL prices first), within their genre."""
    books = _t(spark, tables_dir, "books").join(_t(spark, tables_dir, "genres"), on="genre_id", how="inner")
    ranked = windows.rank_within(books, ["genre_id"], "price", "rank_by_price", descending=True, nulls_first=True)
    return ranked.select("book_id", "title", "genre_name", "price", "rank_by_price")


BOOK_PRICE_RANK_IN_GENRE_SQL = """
select book_id, title, genre_name, price, rank() over (partition by genre_id order by price desc nulls first) as rank_by_price
from books join genres using (genre_id)
"""

BOOK_COLUMNS = "book_id bigint, title string, published_date date, author_id bigint, genre_id bigint, price decimal(10,2)"


def bulk_reprice_genre(
    spark: SparkSession, tables_dir: str, genre_id: int = 3, percentage_change: str = "5.00", out_dir: str | None = None
) -> DataFrame:
    """Change one genre's prices by a percentage; the new books table is written to a new location."""
    new = changes.update_prices(_t(spark, tables_dir, "books"), genre_id, percentage_change)
    path = out_dir or run_dir(spark, "bulk_reprice_genre")
    conform(new, BOOK_COLUMNS + ", updated boolean").write.mode("errorifexists").parquet(path)
    return read_back(spark, path, BOOK_COLUMNS + ", updated boolean")


BULK_REPRICE_GENRE_SQL = """
select book_id, title, published_date, author_id, genre_id,
  case when genre_id = 3 and price is not null then round(price + price * 5.00 / 100, 2)::decimal(10,2) else price end as price,
  coalesce(genre_id = 3 and price is not null, false) as updated
from books
"""


def backdate_customer_join_dates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Move join dates back to the customer's first purchase when earlier; write the new customers table."""
    new = changes.backdate_join_dates(_t(spark, tables_dir, "bookstore_customers"), _t(spark, tables_dir, "bookstore_sales"))
    new = new.select("customer_id", "first_name", "last_name", "email", "join_date", "changed")
    path = out_dir or run_dir(spark, "backdate_customer_join_dates")
    new.write.mode("errorifexists").parquet(path)
    return read_back(spark, path, new)


BACKDATE_CUSTOMER_JOIN_DATES_SQL = """
with f as (select customer_id, min(sale_date) as first_sale from bookstore_sales where sale_date is not null group by 1)
select customer_id, first_name, last_name, email,
  case when first_sale < join_date then first_sale else join_date end as join_date,
  coalesce(first_sale < join_date, false) as changed
from bookstore_customers left join f using (customer_id)
"""


def sales_before_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales dated strictly before the buying customer's join date."""
    return changes.sales_before_joining(_t(spark, tables_dir, "bookstore_sales"), _t(spark, tables_dir, "bookstore_customers"))


SALES_BEFORE_JOIN_SQL = """
select s.sale_id, s.customer_id, s.sale_date, c.join_date
from bookstore_sales s join bookstore_customers c on s.customer_id = c.customer_id and s.sale_date < c.join_date
"""


def genre_average_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average book price per genre, rounded half away from zero to cents; NULL for a genre without prices."""
    books = _t(spark, tables_dir, "books").filter(F.col("price").isNotNull())
    sums = books.groupBy("genre_id").agg(
        F.sum((F.col("price") * 100).cast("bigint")).alias("_cents"), F.count(F.lit(1)).alias("_n")
    )
    out = _t(spark, tables_dir, "genres").join(sums, on="genre_id", how="left")
    return out.select("genre_id", "genre_name", changes.rounded_mean_money(F.col("_cents"), F.col("_n")).alias("avg_price"))


GENRE_AVERAGE_PRICE_SQL = """
with s as (select genre_id, sum((price * 100)::bigint) as c, count(*) as n from books where price is not null group by 1)
select genre_id, genre_name,
  (sign(c) * floor((abs(c) * 2 + n) / (n * 2)) / 100)::decimal(10,2) as avg_price
from genres left join s using (genre_id)
"""


def top_books_by_genre_revenue(spark: SparkSession, tables_dir: str, genre_id: int = 1, n: int = 5) -> DataFrame:
    """The top ``n`` books of a genre by revenue at current prices (unsold books never appear)."""
    books = _t(spark, tables_dir, "books").filter(F.col("genre_id") == genre_id).select("book_id", "price")
    # every sale of a book uses its one current price, so revenue = price x total quantity: sales are reduced
    # to one row per book (combined map-side) before the join, and a bestseller never travels row by row
    sold = _t(spark, tables_dir, "bookstore_sales").groupBy("book_id").agg(
        F.sum(F.col("quantity").cast("decimal(38,0)")).alias("_units")
    )
    revenue = sold.join(books, on="book_id", how="inner").select(
        "book_id", (F.col("price") * F.col("_units")).cast("decimal(38,2)").alias("total_revenue")
    )
    top = topk.top_n(revenue, [F.col("total_revenue").desc_nulls_first(), F.col("book_id").asc()], n, "rank")
    return top.select("rank", "book_id", "total_revenue")


TOP_BOOKS_BY_GENRE_REVENUE_SQL = """
with r as (select book_id, sum(price * quantity)::decimal(38,2) as total_revenue
           from bookstore_sales join books using (book_id) where genre_id = 1 group by 1)
select row_number() over (order by total_revenue desc nulls first, book_id) as rank, book_id, total_revenue
from r order by total_revenue desc nulls first, book_id limit 5
"""


def customer_change_audit(spark: SparkSession, tables_dir: str, audit_dir: str | None = None) -> DataFrame:
    """One audit row per changed first name, last name or email per edit; rows are appended to an audit table."""
    log = changes.audit_changes(
        _t(spark, tables_dir, "bookstore_customers"),
        _t(spark, tables_dir, "customer_edits"),
        "customer_id",
        ["first_name", "last_name", "email"],
        "edit_id",
        "changed_at",
        "changed_by",
    )
    path = audit_dir or run_dir(spark, "customer_change_audit")
    log.write.mode("append").parquet(path)
    return log


CUSTOMER_CHANGE_AUDIT_SQL = """
with e as (select distinct * from customer_edits),
s as (
  select customer_id, 0 as seq, null::timestamp as changed_at, null::bigint as edit_id, first_name, last_name, email,
    null as changed_by
  from bookstore_customers where customer_id in (select customer_id from e)
  union all
  select customer_id, 1, changed_at, edit_id, first_name, last_name, email, changed_by from e
),
l as (select *, lag(first_name) over w as p_first, lag(last_name) over w as p_last, lag(email) over w as p_email,
        row_number() over w as rn
      from s window w as (partition by customer_id order by seq, changed_at, edit_id))
select customer_id, edit_id, column_name, old_value, new_value, changed_at, changed_by from (
  select customer_id, edit_id, 'first_name' as column_name, p_first as old_value, first_name as new_value, changed_at, changed_by, seq from l
  union all select customer_id, edit_id, 'last_name', p_last, last_name, changed_at, changed_by, seq from l
  union all select customer_id, edit_id, 'email', p_email, email, changed_at, changed_by, seq from l
) where seq = 1 and old_value is distinct from new_value
"""


def reprice_books_by_sales_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raise prices 10% per ten recorded sale rows, compounding with rounding at each step."""
    return changes.reprice_by_volume(_t(spark, tables_dir, "books"), _t(spark, tables_dir, "bookstore_sales"))


def archive_old_sales(
    spark: SparkSession, tables_dir: str, cutoff: dt.date | str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Flag sales strictly before ``cutoff``; archived and live rows are written from one pass.

    Each run writes ``split/run=N`` with the rows it archived (``archived=true``) and the new live table
    (``archived=false``). A later run on the same folder starts from the last live table, so it archives only what
    is left; a run that stopped before it was complete is written anew. The archive is all runs' archived rows.
    """
    cutoff = cutoff or dt.date.today()
    root = out_dir or run_dir(spark, "archive_old_sales")
    run = 0
    while path_exists(spark, f"{root}/split/run={run}/_SUCCESS"):
        run += 1
    if run:
        sales = read_parquet(spark, f"{root}/split/run={run - 1}/archived=false", SALES)
    else:
        sales = _t(spark, tables_dir, "bookstore_sales")
    flagged = changes.flag_before(sales, "sale_date", cutoff, "archived")
    flagged.write.mode("overwrite").partitionBy("archived").parquet(f"{root}/split/run={run}")
    out = read_back(spark, f"{root}/split/run={run}", SALES + ", archived boolean")
    return out.select("sale_id", "book_id", "customer_id", "quantity", "sale_date", F.col("archived").cast("boolean"))


ARCHIVE_OLD_SALES_SQL = """
select sale_id, book_id, customer_id, quantity, sale_date, coalesce(sale_date < current_date, false) as archived
from bookstore_sales
"""


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bookstore customer: revenue at current book prices, sale count, and first and last purchase dates.

    Sales are first reduced to one row per (customer, book) with the units bought (combined map-side), then
    priced by joining the books table; a sale of a book without a price (or of an unknown book) adds to the
    sale count but not to revenue. Every customer appears; one with no sales has revenue 0 and no dates.
    """
    sales = _t(spark, tables_dir, "bookstore_sales")
    per_book = sales.groupBy("customer_id", "book_id").agg(
        F.sum(F.col("quantity").cast("decimal(38,0)")).alias("_units"),
        F.count(F.lit(1)).alias("_sales"),
        F.min("sale_date").alias("_first"),
        F.max("sale_date").alias("_last"),
    )
    priced = per_book.join(_t(spark, tables_dir, "books").select("book_id", "price"), on="book_id", how="left")
    per_customer = priced.groupBy("customer_id").agg(
        F.sum(F.col("price") * F.col("_units")).cast("decimal(38,2)").alias("revenue"),
        F.sum("_sales").alias("sale_count"),
        F.min("_first").alias("first_purchase"),
        F.max("_last").alias("last_purchase"),
    )
    customers = _t(spark, tables_dir, "bookstore_customers").select("customer_id")
    out = customers.join(per_customer, on="customer_id", how="left")
    return out.select(
        "customer_id",
        F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(38,2)")).alias("revenue"),
        F.coalesce(F.col("sale_count"), F.lit(0)).cast("bigint").alias("sale_count"),
        "first_purchase",
        "last_purchase",
    )


CUSTOMER_LIFETIME_VALUE_SQL = """
with s as (select s.customer_id, sum(b.price * s.quantity) as revenue, count(*) as sale_count,
             min(s.sale_date) as first_purchase, max(s.sale_date) as last_purchase
           from bookstore_sales s left join books b using (book_id) group by 1)
select c.customer_id, coalesce(s.revenue, 0)::decimal(38,2) as revenue, coalesce(s.sale_count, 0) as sale_count,
  s.first_purchase, s.last_purchase
from bookstore_customers c left join s using (customer_id)
"""


def current_customers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every customer's record after all saved edits, written as a new customers table.

    The last edit holds the full record, so values that it blanks are blank. A customer known only from edits has
    no join date. Applying the same edits again, or in another order, gives the same table.
    """
    last = _t(spark, tables_dir, "customer_edits").groupBy("customer_id").agg(
        F.max_by(F.struct("first_name", "last_name", "email", "changed_at", "changed_by"), F.struct("changed_at", "edit_id")).alias("e")
    )
    customers = _t(spark, tables_dir, "bookstore_customers").withColumnRenamed("customer_id", "known_id")
    both = customers.join(last, F.col("known_id") == F.col("customer_id"), "full")
    record = [F.when(F.col("e").isNotNull(), F.col(f"e.{c}")).otherwise(F.col(c)).alias(c) for c in ("first_name", "last_name", "email")]
    customer = F.coalesce("known_id", "customer_id").alias("customer_id")
    path = out_dir or run_dir(spark, "current_customers")
    both.select(customer, *record, "join_date", "e.changed_at", "e.changed_by").write.parquet(path)
    return spark.read.parquet(path)


CURRENT_CUSTOMERS_SQL = """
with e as (select * from customer_edits qualify row_number() over (partition by customer_id order by changed_at desc, edit_id desc) = 1)
select coalesce(c.customer_id, e.customer_id) as customer_id,
  case when e.edit_id is null then c.first_name else e.first_name end as first_name,
  case when e.edit_id is null then c.last_name else e.last_name end as last_name,
  case when e.edit_id is null then c.email else e.email end as email, join_date, changed_at, changed_by
from bookstore_customers c full join e using (customer_id)
"""


def monthly_genre_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, units and revenue at current prices per month and genre; undated sales and unknown books count too."""
    month = F.trunc("sale_date", "month").alias("month")
    sold = _t(spark, tables_dir, "bookstore_sales").groupBy(month, "book_id").agg(
        F.count(F.lit(1)).alias("_sales"), F.sum(F.col("quantity").cast("decimal(38,0)")).alias("_units")
    )
    books = _t(spark, tables_dir, "books").select("book_id", "genre_id", "price")
    totals = sold.join(books, on="book_id", how="left").groupBy("month", "genre_id").agg(
        F.sum("_sales").alias("sales"),
        F.sum("_units").cast("bigint").alias("units"),
        F.sum(F.col("price") * F.col("_units")).cast("decimal(38,2)").alias("revenue"),
    )
    named = totals.join(_t(spark, tables_dir, "genres"), on="genre_id", how="left")
    return named.select("month", "genre_id", "genre_name", "sales", "units", "revenue")


MONTHLY_GENRE_SALES_SQL = """
select date_trunc('month', sale_date)::date as month, genre_id, any_value(genre_name) as genre_name, count(*) as sales,
  sum(quantity)::bigint as units, sum(price * quantity)::decimal(38,2) as revenue
from bookstore_sales left join books using (book_id) left join genres using (genre_id) group by 1, 2
"""


def bookstore_broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that point to an author, genre, book or customer that does not exist, one row per broken link."""
    links = [
        ("books", "book_id", "author_id", "authors"),
        ("books", "book_id", "genre_id", "genres"),
        ("bookstore_sales", "sale_id", "book_id", "books"),
        ("bookstore_sales", "sale_id", "customer_id", "bookstore_customers"),
        ("customer_edits", "edit_id", "customer_id", "bookstore_customers"),
    ]
    broken = []
    for table, row_id, column, target in links:
        rows = _t(spark, tables_dir, table).filter(F.col(column).isNotNull())
        missing = rows.join(_t(spark, tables_dir, target).select(column), on=column, how="left_anti")
        found = missing.select(F.lit(table).alias("table_name"), F.col(row_id).alias("row_id"), F.lit(column).alias("column_name"), F.col(column).alias("missing_id"))
        broken.append(found.distinct() if table == "customer_edits" else found)  # edits can be delivered twice
    return reduce(DataFrame.unionByName, broken)


BOOKSTORE_BROKEN_LINKS_SQL = """
select 'books' as table_name, book_id as row_id, 'author_id' as column_name, author_id as missing_id
from books where author_id is not null and author_id not in (select author_id from authors)
union all select 'books', book_id, 'genre_id', genre_id from books where genre_id not in (select genre_id from genres)
union all select 'bookstore_sales', sale_id, 'book_id', book_id from bookstore_sales where book_id not in (select book_id from books)
union all select 'bookstore_sales', sale_id, 'customer_id', customer_id from bookstore_sales
  where customer_id not in (select customer_id from bookstore_customers)
union all select distinct 'customer_edits', edit_id, 'customer_id', customer_id from customer_edits
  where customer_id not in (select customer_id from bookstore_customers)
"""
