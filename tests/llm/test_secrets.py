"""Secrets by form and by guessing cost.  All credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time

import pytest

from vendora.llm import secrets

KEY = "AKIA" + "Q7" * 8
DIGEST = "0123456789abcdef" * 2


@pytest.mark.parametrize("text,spans", [
    (None, ""), ("", ""), ("nothing here", ""),
    ("é Password = 'abcd1234'", "assign:2:22"),
    ("token=short api_key: longenough", "assign:12:31"),
    (f"{KEY} and {DIGEST}", f"access:0:20,hex:25:57"),
    (f'token = "{DIGEST}"', f"assign:0:41,hex:9:41"),
    ("paſſword=abcdefgh1", ""),
    ("pwd: monday2024", ""), ("pwd: qwertyuiop", ""), ("login: aaaaaaaaaaaa", ""),
    ("pwd: x9$Kq2!vLm7#", "guess:5:17"), ("passphrase is x9$Kq2!vLm7#", "guess:14:26"),
    ("login information follows", ""), ("a login is required. You pass responsibilities on", ""),
    ("login https://example.com/a1b2c3d4", ""),
    ("password: x9$Kq2!vLm7#", "guess:10:22"), ('{"api_key":"x9$Kq2!vLm7#","n":1}', "guess:12:24"),
    ("login credentials: x9$Kq2!vLm7#", "guess:19:31"), ("access key passphrase: x9$Kq2!vLm7#", "guess:23:35"),
    ("password=Winter2024!Xk9$zz", "assign:0:19,guess:9:26"), ("token=abcd1234, then", "assign:0:14"),
])
def test_spans(text, spans):
    assert secrets.listed(secrets.find_secrets(text)) == spans


def test_words_of_the_corpus_are_no_secrets(spark):
    texts = ["the login: registration form", "registration is unavailable", "credentials: unavailable now",
             "pwd: x9$Kq2!vLm7# registration"] * 2
    words = secrets.corpus_words(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert [secrets.listed(secrets.find_secrets(t, words)) for t in texts[:4]] == ["", "", "", "guess:5:17"]


@pytest.mark.parametrize("part", ["pwd=", "pwd=x", "token=abcdefgh;", "login:dragon", "pass is ", "pwd='"])
def test_a_long_text_full_of_hints_takes_no_longer(part):
    started = time.process_time()
    secrets.find_secrets(part * (100_000 // len(part)))
    assert time.process_time() - started < 5


def plain_cost(value, words):
    """Cheapest of all ways to cut ``value`` into single characters and listed words."""
    sizes = ((str.isdigit, 10), (str.islower, 26), (str.isupper, 26), (lambda c: not c.isalnum(), 33))
    letter = math.log10(sum(n for kind, n in sizes if any(map(kind, value))))

    def rest(at, after_letter):
        if at == len(value):
            return 0.0
        ways = [letter + rest(at + 1, True)]
        for end in range(at + 1, len(value) + 1):
            if value[at:end] in words:
                ways.append((math.log10(2) if at else 0) + words[value[at:end]] + rest(end, False))
        return min(ways)

    return rest(0, False)


def test_cost_is_that_of_the_cheapest_cut():
    """Letters without dates, walks or repeats, so that only words and single characters count."""
    rng, words = random.Random(2), {"mox": 0.5, "oxk": 0.2, "moxkiz": 1.4, "ziv": 0.9}
    for _ in range(200):
        value = "".join(rng.choice(["mox", "oxk", "ziv", "kiz", "m", "v"]) for _ in range(3))
        if not re.search(r"(.{1,4})\1", value):
            assert secrets.guess_cost(value, words) == pytest.approx(plain_cost(value, words))


def test_known_parts_make_guessing_cheap():
    hard = secrets.guess_cost("x9$Kq2!vLm7#")
    for easy in ("password2024", "qwertyuiop12", "abababababab", "dragon19991231", "P4ssw0rdking"):
        assert secrets.guess_cost(easy) < hard / 2


@pytest.mark.parametrize("text,clean", [
    ("password=Winter2024!Xk9$zz end", "password=[secret] end"),
    ("password=Winter2024! end", "password=[secret] end"),
    ("Bearer " + "x9Kq2vLm7-_." * 50 + " end", "Bearer [secret] end"),
    ("(token='abcd1234'), end", "(token='[secret]'), end"),
])
def test_nothing_of_a_value_stays(text, clean):
    assert secrets.redacted(text) == clean


def test_redaction_and_columns(spark):
    text = f"key token={DIGEST} pwd: x9$Kq2!vLm7# end"
    docs = spark.createDataFrame([(1, text, "a"), (2, None, "b"), (3, "clean", "c")],
                                 "doc_id long, text string, spans string")
    rows = docs.select(secrets.without_secrets(docs.text).alias("t"), secrets.secret_spans(docs.text).alias("s")).collect()
    assert [r["t"] for r in rows] == ["key token=[secret] pwd: [secret] end", None, "clean"]
    assert (rows[0]["s"]["n_assign"], rows[0]["s"]["n_hex"], rows[0]["s"]["n_guess"]) == (1, 1, 1)
    assert rows[0]["s"]["base_sha256"] == hashlib.sha256(b"assign:4:42,hex:10:42").hexdigest()
    assert rows[1]["s"]["base_sha256"] == hashlib.sha256(b"").hexdigest()
