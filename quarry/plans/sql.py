"""SQL fragments shared by the statements of each job's result, run in DuckDB by the tests."""

# last_review read as a date only when it is a real calendar day written exactly YYYY-MM-DD
ISO_DATE = (
    "(case when regexp_full_match(last_review, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "then try_strptime(last_review, '%Y-%m-%d')::date end)"
)
# the analysis view of price: exactly 0 counts as missing
PRICE0 = "(case when price <> 0 then price end)"
