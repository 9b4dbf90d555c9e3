"""Filter orders, token alignment and personal data, against plain Python on small tables made up here."""

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import filter_audit, personal_data, queries, token_alignment

LONG = " ".join(f"word{i}" for i in range(150))
TEXTS = [
    None, "", " ", LONG, LONG, LONG + " #", "A " * 200, "SHOUT " * 20, LONG.upper(), LONG + "\x0b" + LONG, "short | text", "short | text",
    "Ünï cödé x", "a" * 3000, LONG.replace(" ", "\t\n"), None, "",
]


def store(spark, folder, **tables):
    for name, (rows, kinds) in tables.items():
        spark.createDataFrame(rows, kinds).write.parquet(f"{folder}/{name}.parquet")
    return folder


def documents(texts=TEXTS):
    rows = [(i, t, ("en", "de", None)[i % 3], "s", len(t or ""), "extra") for i, t in enumerate(texts)]
    return rows, "doc_id long, text string, lang string, source string, n_chars long, mask string"


def failures(texts):
    seen = set()
    for text in texts:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield {
            name for name, fails in zip("ABCDE", (
                len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                bool(re.search("[#$%&*|]", text)), text in seen,
            )) if fails
        }
        seen.add(text)


def test_filter_orders_match_applying_them_one_by_one(spark, scratch):
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, len(TEXTS), 2)] + [(0, 0, 0), (None, 1, 1), (99, 1, 1), (3, None, None)]
    folder = store(spark, scratch, documents=documents(), labels=(labels, "doc_id long, quality int, toxic int"))
    failed = list(failures(TEXTS))
    good, toxic = ({i for i, *v in labels if v[k] == 1} for k in (0, 1))
    want = {}
    for k, part in enumerate(("en", "de", "")):
        own = range(k, len(TEXTS), 3)
        for order in map("".join, permutations("ABCDE")):
            left = set(own)
            for step, name in enumerate(order, 1):
                fails = {i for i in own if name in failed[i]}
                gone = left & fails
                unique = sum(failed[i] == {name} for i in own)
                want[part, order, step] = [len(left - gone), len(gone), len(fails - left), unique, len(gone & good), len(gone & toxic)]
                left -= gone
    shares = Counter()
    for (part, order, step), counts in want.items():
        shares[part, order[step - 1]] += counts[1]
    got = queries.filter_orders(spark, folder).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:9]) for r in got} == want and len(got) == 3 * 600
    assert all(r.shapley == shares[r.part, r.filter_order[r.step - 1]] for r in got)


def test_filter_audit_without_documents_or_keys(spark):
    rows, kinds = documents([LONG, LONG, LONG])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.failed_filters(spark.createDataFrame([], kinds), labels), "ABCDE").count() == 0
    # without keys no text is a copy of an earlier one; of rows with one key neither is
    for key in (None, 7):
        cells = filter_audit.failed_filters(spark.createDataFrame([(key, *r[1:]) for r in rows], kinds), labels)
        assert {r["mask"] for r in cells.collect()} == {0}


def plain_alignment(texts):
    """Groups and links by looking at every pair of tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte = token_alignment.byte_of()
    for text in texts:
        a, b = [], []
        if text:
            a = [(i, bytes(byte[c] for c in a_model.id_to_token(i))) for i in a_model.encode(" " + text, add_special_tokens=False).ids]
            for i in b_model.encode(text):
                piece = b_model.id_to_piece(i)
                b.append((i, bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()))
            if any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
                a, b = [], []
        spans = [[(i, int(end) - len(t), int(end)) for (i, t), end in zip(side, np.cumsum([len(t) for _, t in side]))] for side in (a, b)]
        links = [(i, j) for i, s, e in spans[0] for j, u, v in spans[1] if s < v and u < e]
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = [
            "|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in spans) for low, high in zip([0, *cuts], cuts)
        ]
        yield len(a), len(b), groups, links


ODD = [
    None, "", " ", "  two  blanks ", "unbelievably <s> <|endoftext|> 12.5", "日本語 und Ünï cödé 😀", "a▁b", "tab\tand\nline\r\n", "\x00\x01", "ｆｕｌｌ", "the cat", "the cat",
    " " * 1500 + "x", "antidisestablishmentarianism " * 40,
]


def test_alignment_matches_all_pairs_of_tokens(spark, scratch):
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choice("ab cdeé日'1. \n") for _ in range(rng.randint(1, 80))) for _ in range(60)]
    want = list(plain_alignment(texts))
    count = Counter(link for *_, links in want for link in links)
    most = defaultdict(int)
    for (_, j), n in count.items():
        most[j] = max(most[j], n)
    folder = store(spark, scratch, documents=documents(texts))
    found = token_alignment.align_tokens(spark.read.parquet(f"{folder}/documents.parquet"))
    texts_of = {r.doc_id: r["groups"] for r in found.collect()}
    got = {r.doc_id: r for r in queries.aligned_tokens(spark, folder).collect()}
    assert len(got) == len(texts)
    for i, (n_a, n_b, groups, links) in enumerate(want):
        r, written = got[i], ";".join(groups)
        assert texts_of[i] == written, texts[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, len(groups), len(links)), texts[i]
        assert r.n_best == sum(count[link] == most[link[1]] for link in links) and r.count_sum == sum(count[link] for link in links)
        assert r.groups_sha256 == (sha256(written.encode()).hexdigest() if written else "")


def test_alignment_of_an_empty_table_and_repeated_keys(spark):
    rows, kinds = documents(["the cat", None])
    assert token_alignment.align_tokens(spark.createDataFrame([], kinds)).count() == 0
    docs = spark.createDataFrame([(None, *rows[0][1:]), (None, *rows[0][1:]), (1, *rows[1][1:])], kinds)
    assert sorted(r.n_links for r in token_alignment.align_tokens(docs).collect()) == [0, 2, 2]


def test_group_ends_over_long_chains():
    # tokens of two and three bytes that never end together before the last byte, and a part where all do
    a, b = np.append(np.arange(2, 4000, 2), 4001), np.append(np.arange(1, 4000, 2), 4001)
    at_a, at_b = (np.repeat(np.arange(len(s)), np.diff(s, prepend=0)) for s in (a, b))
    group_a, group_b = token_alignment.group_ends(a, b, at_a, at_b)
    assert set(group_a) == set(group_b) == {len(b) - 1}


# all persons, numbers and addresses below are made up for the tests
PERSONAL = [
    None, "", "write to anna.b+x@mail.example.org now", "a@b@c.de, x@y and @z.org.", "host 10.0.0.256 or 10.0.0.1.7, 010.2.3.4", "card 4111 1111 1111 1111 ok",
    "number 4111 1111 1111 1112", "call +49 (30) 1234-5678.", "+1 2 is short", "1" * 3000, "x" * 20000 + "@ma.il", "+" + "1" * 40, "a.b@c.d+e@f.gh",
    "4111111111111111 4111111111111111",
]


def test_personal_data_matches_plain_patterns(spark, scratch):
    folder = store(spark, scratch, documents=documents(PERSONAL))
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s, d: 12 <= len(d) <= 19 and sum(int(c) if i % 2 == 0 else int(c) * 2 - 9 * (c > "4") for i, c in enumerate(d[::-1])) % 10 == 0),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 9 <= len(d) <= 15),
    }
    for r in queries.document_personal_data(spark, folder).collect():
        text = PERSONAL[r.doc_id] or ""
        found = [
            (m.start(), k, f"{name}:{m.start()}:{m.end()}")
            for k, (name, (pattern, valid)) in enumerate(plain.items())
            for m in re.finditer(pattern, text)
            if valid(m[0], re.sub("[^0-9]", "", m[0]))
        ]
        spans = [s for *_, s in sorted(found)]
        assert r.base_sha256 == sha256(",".join(spans).encode()).hexdigest(), (text[:50], spans, r.spans)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k) for s in spans) for k in plain]
        assert set(spans) <= set(r.spans.split(",")) or not spans


@pytest.mark.parametrize("text, found", {
    "IBAN: GB82 WEST 1234 5698 7654 32.": ["GB82 WEST 1234 5698 7654 32"],
    "IBAN: GB83 WEST 1234 5698 7654 32.": [],
    "She was born on 12.03.1985 in Bern": ["12.03.1985"],
    "The match on 12.03.1985 in Bern": [],
    "SSN 123-45-6789": ["123-45-6789"],
    "part 123-45-6789": [],
    "Tel. 030 1234 5678": ["030 1234 5678"],
    "sizes 030 1234 5678": [],
    "IP address 2001:db8::ff00:42:8329": ["2001:db8::ff00:42:8329"],
    "at 12:30:45 sharp": [],
}.items())
def test_words_nearby_decide_on_weak_spans(text, found):
    assert [text[s["start"] : s["end"]] for s in personal_data.spans_of(text)] == found


def test_redacted_texts_keep_the_rest(spark):
    docs = spark.createDataFrame([(1, "é mail a@b.org, call +49 30 1234567!", "x"), (1, None, "y"), (None, "", None)], "doc_id long, text string, spans string")
    rows = personal_data.redact(docs).collect()
    assert sorted((r.text or "-", r.spans or "-") for r in rows) == [("-", "-"), ("-", "y"), ("é mail [email], call [phone]!", "x")]
