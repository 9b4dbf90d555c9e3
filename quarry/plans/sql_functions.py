"""Bookstore lookups as SQL functions, for callers who work in SQL.

``avg_price_by_genre(genre_id)`` returns a genre's average book price rounded half away from zero to cents (NULL
for a genre without priced books). ``top_n_books_by_genre(genre_id, n)`` is a table function returning the ids
of a genre's top ``n`` books by revenue at current prices (ties to the smaller id; unsold books never appear).
Both are temporary functions over temporary views of the tables in ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from quarry.sources.tables import read_table

AVG_PRICE_BY_GENRE = """
CREATE OR REPLACE TEMPORARY FUNCTION avg_price_by_genre(g BIGINT) RETURNS DECIMAL(10,2)
RETURN (
  SELECT CAST(SIGN(SUM(CAST(price * 100 AS BIGINT))) * FLOOR((ABS(SUM(CAST(price * 100 AS BIGINT))) * 2 + COUNT(*))
              / (COUNT(*) * 2)) / 100 AS DECIMAL(10,2))
  FROM quarry_books WHERE genre_id = g AND price IS NOT NULL
)
"""

TOP_N_BOOKS_BY_GENRE = """
CREATE OR REPLACE TEMPORARY FUNCTION top_n_books_by_genre(g BIGINT, n INT) RETURNS TABLE (book_id BIGINT)
RETURN
  SELECT book_id FROM (
    SELECT b.book_id, ROW_NUMBER() OVER (ORDER BY b.price * s.units DESC NULLS FIRST, b.book_id) AS position
    FROM quarry_books b
    JOIN (SELECT book_id, SUM(quantity) AS units FROM quarry_bookstore_sales GROUP BY book_id) s ON s.book_id = b.book_id
    WHERE b.genre_id = g)
  WHERE position <= n
"""


def register_bookstore_functions(spark: SparkSession, tables_dir: str) -> None:
    """Register the views ``quarry_books``, ``quarry_bookstore_sales`` and the two functions above."""
    read_table(spark, tables_dir, "books").createOrReplaceTempView("quarry_books")
    read_table(spark, tables_dir, "bookstore_sales").createOrReplaceTempView("quarry_bookstore_sales")
    spark.sql(AVG_PRICE_BY_GENRE)
    spark.sql(TOP_N_BOOKS_BY_GENRE)
