"""Find personal data in texts: patterns propose spans, check digits confirm them, and nearby words adjust their score.

Addresses, card numbers that pass their check digit and numbers in international form speak for themselves and are
always reported. A date, a number in a national form or an account number does not: it is reported only if a word
beside it says what it is, or if its own check digits leave little doubt.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructType

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
REACH = 40  # code points before and after a span in which words count
REPORTED = 0.5
SPANS = ArrayType(StructType().add("start", "integer").add("kind", "string").add("end", "integer").add("score", "float"))


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    """Every second digit from the right counts twice, as the sum of its digits; the total ends in 0."""
    values = [int(d) for d in reversed(number)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def passes_mod97(account: str) -> bool:
    """International account numbers: country and check digits moved to the end, letters as 10 to 35, leave 1 modulo 97."""
    account = account.replace(" ", "")
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def is_small_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def is_ipv6(text: str) -> bool:
    try:
        return not ipaddress.IPv6Address(text).is_unspecified
    except ValueError:
        return False


def is_card(text: str) -> bool:
    digits = digits_of(text)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def is_person_number(text: str) -> bool:
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


class Kind(NamedTuple):
    pattern: str
    valid: Callable[[str], bool]
    score: float  # without any word nearby
    words: str  # that make it likelier, in the languages of the corpus
    always: bool = False  # report it whatever its score


# Possessive repeats and look-behinds keep the search linear in long runs of digits or letters.
KINDS = {
    "email": Kind(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+", lambda s: True, 0.9, r"mail|correo|courriel|contact|kontakt", True),
    "ip": Kind(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", is_small_ip, 0.6, r"\bip\b|address|adresse|host|server|login", True),
    "card": Kind(r"[0-9](?:[ -]?[0-9])++", is_card, 0.7, r"card|karte|carte|tarjeta|visa|credit|payment", True),
    "phone": Kind(
        r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(digits_of(s)) <= 15, 0.7, r"phone|\btel|call|mobil|fax|anruf|appel|llam|teléfono", True
    ),
    "account": Kind(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", passes_mod97, 0.8, r"iban|account|konto|compte|cuenta"),
    "ipv6": Kind(r"(?<![0-9A-Za-z:.])(?=[0-9A-Fa-f]{0,4}:)[0-9A-Fa-f:]{6,39}(?![0-9A-Za-z:.])", is_ipv6, 0.4, r"\bip|address|adresse|host|server|login"),
    "person_number": Kind(
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", is_person_number, 0.4, r"\bssn\b|social security|sozialversicherung|sécurité sociale|seguridad social"
    ),
    "local_phone": Kind(
        r"(?<![0-9+(.-])(?:\([0-9]{2,5}\) ?|0?[0-9]{2,4}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9-])",
        lambda s: 9 <= len(digits_of(s)) <= 12, 0.2, r"phone|\btel|\bcall|mobil|\bfax|anruf|appelez|teléfono",
    ),
    "birth_date": Kind(
        r"(?<![0-9])(?:(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9][./][01]?[0-9][./](?:19|20)[0-9]{2})(?![0-9])",
        lambda s: True, 0.1, r"\bborn\b|birth|\bdob\b|geboren|geburts|\bnée?\b|naissance|nacid[oa]|nacimiento",
    ),
}
HELPFUL = 0.4  # what a word nearby adds
DOUBTFUL = re.compile(r"version|example|beispiel|exemple|ejemplo|invoice|order|\bisbn\b", re.I)  # and what takes half of that away
_PATTERNS = {name: (re.compile(k.pattern), re.compile(k.words, re.I)) for name, k in KINDS.items()}


def matches(kind: str, text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches without overlap; those that fail their check are dropped."""
    pattern, done = _PATTERNS[kind][0], 0
    for found in pattern.finditer(text):
        start, end = found.span()
        if kind == "email":
            # from the sign back to where the name begins, so that long words without one cost nothing
            before = text[done:start]
            start = done + len(before.rstrip(LOCAL))
            if start == found.start():
                continue
            done = end
        if KINDS[kind].valid(text[start:end]):
            yield start, end


def spans_of(text: str) -> list[dict]:
    """All reported spans by start, then kind as listed in ``KINDS``. One that lies inside an earlier kind's span is left
    out, unless its kind is always reported."""
    spans: list[dict] = []
    for number, (name, kind) in enumerate(KINDS.items()):
        if kind.always or any(c in text for c in "0123456789:"):
            taken = [] if kind.always else [(s["start"], s["end"]) for s in spans]
            for start, end in matches(name, text):
                near = text[max(0, start - REACH) : start] + "\n" + text[end : end + REACH]
                score = kind.score + HELPFUL * bool(_PATTERNS[name][1].search(near)) - HELPFUL / 2 * bool(DOUBTFUL.search(near))
                if kind.always or (score >= REPORTED and not any(a < end and start < b for a, b in taken)):
                    spans.append({"start": start, "kind": name, "end": end, "score": min(1.0, max(0.0, score)), "rank": number})
    return sorted(spans, key=lambda s: (s["start"], s["rank"]))


@F.arrow_udf(SPANS)
def personal_data(texts: pa.Array) -> pa.Array:
    return pa.array([spans_of(t.as_py() or "") for t in texts], to_arrow_type(SPANS))


def written(spans: Column) -> Column:
    """``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """``docs`` with a column ``into``: spans of personal data as ``(start, kind, end, score)``, in code points, end exclusive.

    Null and empty texts have no spans. Every row gets its own result, also repeated ones, and all other columns stay
    as they are; one that is already called ``into`` is replaced.
    """
    return docs.withColumn(into, personal_data(F.col(text)))


def redact(docs: DataFrame, text: str = "text", into: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets; overlapping ones count as the first."""
    return docs.withColumn(into, _redacted(F.col(text)))


@F.arrow_udf(StringType())
def _redacted(texts: pa.Array) -> pa.Array:
    def clean(text: str | None) -> str | None:
        parts, at = [], 0
        for span in spans_of(text) if text else ():
            if span["start"] >= at:
                parts += [text[at : span["start"]], f"[{span['kind']}]"]
            at = max(at, span["end"])
        return "".join([*parts, text[at:]]) if text else text

    return pa.array([clean(t.as_py()) for t in texts], pa.string())
