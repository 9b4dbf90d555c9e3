"""Find secrets in texts, and weaker candidates through the parts of a credential that stand near each other.

A password assignment, an access key or a long hexadecimal string is reported on its own. A user name, a short
or unlabelled secret or a host is not: each is common in clean text. It is reported only when a part of another
role (who, secret, where) stands within reach in the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import work_root

SECRET_LABELS = r"password|passwd|secret|token|api_?key"  # with long values, these are reported on their own
# a label may have a prefix, as in db_password or aws_secret_access_key
OTHER_LABELS = r"pwd|(?<![A-Za-z0-9])pass(?:phrase)?|(?:secret|access|private|account|signing|encryption)[_-]?(?:access[_-]?)?key"
NAME_LABELS = r"user|username|login|account|client_?id|access_?key_?id"
IS = r"""["']?\x20*[:=]\x20*["']?"""

# kind: (pattern, group holding the value, fewest characters of the value)
STRONG = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
WEAK = {
    "identifier": (rf"(?i)(?<![A-Za-z0-9])(?:{NAME_LABELS}){IS}([A-Za-z0-9+/_.@-]{{3,}})", 1, 3),
    "candidate": (rf"(?i)(?:(?:{SECRET_LABELS}){IS}(?![A-Za-z0-9+/_.=-]{{12}})|(?:{OTHER_LABELS}){IS})([A-Za-z0-9+/_.=-]{{4,}})", 1, 4),
    "endpoint": (r"""(?i)(?:\b(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+|(?<![a-z0-9])(?:host|server|endpoint)["']?\x20*[:=]\x20*["']?[a-z0-9.-]{3,})""", 0, 1),
    # lower case, upper case and digits in one long word without a known label; with slashes only from 40 characters on,
    # since shorter ones are mostly paths
    "opaque": (
        r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z0-9+/_-]{20})(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Za-z+/_-]*[0-9])"
        rf"""(?<!(?i:{SECRET_LABELS}|pwd|pass|phrase|key|{NAME_LABELS})["']?\x20{{0,4}}[:=]\x20{{0,4}}["']?)"""
        r"(?:[A-Za-z0-9+_-]{20,}+(?!/)|[A-Za-z0-9+/_-]{40,}+)={0,2}(?:\.[A-Za-z0-9_-]{20,}+)*",
        0,
        20,
    ),
}
KINDS = [*STRONG, *WEAK]
# which part of a credential a kind stands for
ROLES = {"assign": "secret", "access": "who", "hex": "secret", "identifier": "who", "candidate": "secret", "endpoint": "where", "opaque": "secret"}
SPAN = "array<struct<start:int,kind:int,end:int>>"
STRETCH = 256


def spans_of(text: Column, kind: str) -> Column:
    """All matches of one kind as ``(start, kind, end)`` in code points, end exclusive; empty when there are none.

    Matches are taken from left to right without overlap; those whose value is too short are then dropped. The
    text between matches and the matches themselves alternate, so running sums of their lengths give positions.
    """
    pattern, group, least = {**STRONG, **WEAK}[kind]
    regex = F.lit(pattern)
    whole, values, gaps = F.regexp_extract_all(text, regex, F.lit(0)), F.regexp_extract_all(text, regex, F.lit(group)), F.split(text, pattern, -1)
    parts = F.arrays_zip(gaps.alias("gap"), whole.alias("hit"), values.alias("value"))
    none = F.expr(f"cast(array() as {SPAN})")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        keep = F.coalesce(F.length(part["value"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    def gathered(parts: Column) -> Column:
        """Adding to an array copies it, so spans are gathered by stretches of parts first."""

        def stretch(state: Column, first: Column) -> Column:
            start = F.struct(state["at"].alias("at"), none.alias("found"))
            return F.aggregate(
                F.slice(parts, first, F.lit(STRETCH)), start, step,
                lambda s: F.struct(s["at"].alias("at"), F.concat(state["found"], F.array(s["found"])).alias("found")),
            )

        zero = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<{SPAN}>)").alias("found"))
        return F.aggregate(F.sequence(F.lit(1), F.size(parts), F.lit(STRETCH)), zero, stretch, lambda s: F.flatten(s["found"]))

    # within a lambda the parts are a value; the expression itself would be computed anew for every stretch
    spans = F.get(F.transform(F.array(parts), gathered), F.lit(0))
    return F.when(F.coalesce(F.rlike(text, regex), F.lit(False)), spans).otherwise(none)


def written(spans: Column) -> Column:
    """``kind:start:end`` by start, then kind, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def linked_parts(parts: DataFrame, reach: int = 200) -> DataFrame:
    """Weak parts (``key, start, kind, end``) with a part of another role at most ``reach`` code points away.

    An interval join within each text: both sides are cut into blocks of ``reach`` code points, so a part meets
    only the blocks it touches and their neighbours. A text of any length gives rows in proportion to its parts.
    """
    opaque = KINDS.index("opaque")
    role = F.get(F.array(*[F.lit(ROLES[k]) for k in KINDS]), F.col("kind"))
    parts = parts.withColumn("role", role)
    weak = parts.filter(F.col("kind") >= len(STRONG)).withColumn("block", F.expr(f"start div {reach}"))
    others = parts.withColumn("block", F.explode(F.expr(f"sequence(start div {reach} - 1, (end - 1) div {reach} + 1)")))
    # a long part touches many blocks; the weak one is looked up by the blocks of both its ends
    ends = weak.withColumn("block", F.explode(F.array_distinct(F.array(F.col("block"), F.expr(f"(end - 1) div {reach}")))))
    near = F.expr(f"w.key = o.key and w.block = o.block and w.role <> o.role and w.start < o.end + {reach} and o.start < w.end + {reach}")
    # a long word inside an address or a name is no second part beside it
    apart = F.expr(f"(w.kind <> {opaque} and o.kind <> {opaque}) or w.end <= o.start or o.end <= w.start")
    return ends.alias("w").join(others.alias("o"), near & apart, "left_semi").select("key", "start", "kind", "end").distinct()


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", reach: int = 200) -> DataFrame:
    """Spans of secrets per document: ``key, strong, spans``, both arrays of ``(start, kind, end)``.

    ``strong`` holds what is reported on its own, ``spans`` also the linked weak parts; ``kind`` is an index into
    ``KINDS``. Null and empty texts have no spans; repeated rows get equal results; one output row per input row.
    """
    work_root(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(
        F.col(key).alias("_key"),
        F.xxhash64(F.col(key), body).alias("key"),
        F.concat(*[spans_of(body, k) for k in STRONG]).alias("strong"),
        F.concat(*[spans_of(body, k) for k in WEAK]).alias("weak"),
    ).checkpoint()  # spans alone: the texts are searched once
    parts = found.filter(F.size("weak") > 0).select("key", F.explode(F.concat("strong", "weak")).alias("s")).select("key", "s.*").distinct()
    linked = linked_parts(parts, reach).groupBy("key").agg(F.collect_list(F.struct("start", "kind", "end")).alias("linked"))
    return found.join(linked, "key", "left").select(
        F.col("_key").alias(key), "strong",
        F.when(F.col("linked").isNull(), F.col("strong")).otherwise(F.concat("strong", "linked")).alias("spans"),
    )
