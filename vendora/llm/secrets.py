"""Secrets in text: fixed patterns, and passwords judged by what guessing them costs.

Three kinds of strings are secrets by their form alone: plain values assigned to
names like ``password``, access keys and long hexadecimal strings.  Values with
other symbols, or behind other hints (``pwd``, ``login``, ``passphrase is``), reach
to the next white space or closing quote.  For those a dynamic programme finds the
cheapest way to guess the value as a row of words, dates, repeats, keyboard walks and
brute-force spans; a value that is expensive even then is a secret, while
``login: monday2024`` is not.  The words are those that people put into passwords and
the commonest of the corpus itself, so ``login: registration`` is no secret either.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import corpus_table

_ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"""([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: A hint, what links it to its value, and the value in double or single quotes, or the start of a bare one.
_HINT = re.compile(r"""(?ai)((?:(?<![a-z0-9])(?:pwd|pass|passphrase|passcode|login|auth|bearer|credentials?"""
                   r"""|(?:private|access|secret|signing)[_ -]?key)|password|passwd|secret|token|api[_ -]?key)"""
                   r"""(?![a-z0-9]))["']?(\x20*[:=]\x20*|\x20+is\x20+|\x20+)"""
                   r"""(?u:"((?:\\\S|[^\s"]){8,})|'((?:\\\S|[^\s']){8,})|(?!["'])(\S{8}))""")
_BARE = 5  # group of a bare value
_DIGIT = re.compile("[0-9]")
_SPACE = re.compile(r"\s|\Z")
#: What is left of a value behind the end of its plain part, and what may close a sentence there.
_REST = re.compile(r"""[^\s"']*""")
_CLOSING = ".,;:)]}>\"'"
_CLOSED = re.compile(f"[{re.escape(_CLOSING)}]*")
ASSIGN, ACCESS, HEX, GUESS = "assign", "access", "hex", "guess"
_ORDER = {ASSIGN: 0, ACCESS: 1, HEX: 2, GUESS: 3}
#: Powers of ten of guesses from which a hinted value counts as a secret.
HARD_TO_GUESS = 12.0

#: Words that people put into passwords, commonest first.
WORDS = """password love admin welcome monkey dragon master login sunshine princess football baseball
shadow michael summer winter spring autumn monday friday sunday january march april june july august
october hello secret freedom whatever trust ninja soccer hockey killer george charlie andrew jordan
thomas daniel robert maria anna paul peter john david server default changeme letmein access root
user test guest pass word super magic money flower orange purple yellow green black white blue red
cat dog sun moon star king queen home house office company school mother father baby angel""".split()
#: Commonest words of a corpus that count as guessable, and the lengths they may have.
CORPUS_WORDS = 20_000
_SHORTEST_WORD, _LONGEST_WORD = 3, 20
#: Rows of a keyboard and the plain orders of letters and digits.
WALKS = ["1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz",
         "1qaz2wsx3edc4rfv5tgb6yhn7ujm"]
_NEXT = {a + b for row in WALKS for a, b in zip(row, row[1:])}
_NEXT |= {pair[::-1] for pair in _NEXT}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0\d|1[0-2])[-/.]?(?:[0-2]\d|3[01]))?"
                   r"|(?:[0-2]\d|3[01])[-/.]?(?:0\d|1[0-2])[-/.]?(?:(?:19|20)\d\d|\d\d)")
_LEET = str.maketrans("4301$5@7", "aeoissat")
_CLASSES = [(re.compile("[0-9]"), 10), (re.compile("[a-z]"), 26), (re.compile("[A-Z]"), 26),
            (re.compile("[^0-9A-Za-z]"), 33)]


def _runs(same: list[bool]) -> list[int]:
    """For each position, how many true values follow each other from there on."""
    runs = [0] * (len(same) + 1)
    for at in range(len(same) - 1, -1, -1):
        runs[at] = runs[at + 1] + 1 if same[at] else 0
    return runs


def word_costs(words: list[str]) -> dict[str, float]:
    """Log10 of the guesses that reach each word, the commonest first."""
    return {w: math.log10(n + 2) for n, w in reversed(list(enumerate(words)))}


_PASSWORD_WORDS = word_costs(WORDS)


class Guesser:
    """Guessing costs of a string and of all its endings.

    What endings have in common (repeats, keyboard walks, kinds of characters) is found
    once, so many hints in one long string take no longer than one.
    """

    def __init__(self, value: str, words: Mapping[str, float] = _PASSWORD_WORDS):
        self._value, self._words = value, words
        self._lower = "".join(c if len(c.lower()) != 1 else c.lower() for c in value)
        self._plain = self._lower.translate(_LEET)
        self._repeats = {unit: _runs([False] * unit + [a == b for a, b in zip(value, value[unit:])])
                         for unit in (1, 2, 3, 4)}
        self._walks = _runs([False] + [a + b in _NEXT for a, b in zip(self._lower, self._lower[1:])])
        self._last = [(max((m.start() for m in kind.finditer(value)), default=-1), size) for kind, size in _CLASSES]

    def cost(self, start: int = 0, enough: float = math.inf) -> float:
        """Log10 of the guesses for the ending from ``start``, taken apart in the cheapest way.

        Each further part costs a factor of two for where it begins.  The search ends
        early once every way costs ``enough``, or one way costs less.
        """
        value, size, join = self._value, len(self._value), math.log10(2)
        alphabet = math.log10(sum(n for last, n in self._last if last >= start) or 1)
        best, look = {start: 0.0}, start + 16

        def reach(end: int, cost: float) -> None:
            best[end] = min(best.get(end, math.inf), cost)

        for at in range(start, size):
            if enough < math.inf and best.get(size, math.inf) < enough:
                break
            if at == look:
                if (least := min(best.values())) >= enough:
                    return least
                look += 16
            cost = best.pop(at)
            here = cost + (join if at > start else 0)
            reach(at + 1, cost + alphabet)
            for end in range(at + _SHORTEST_WORD, min(size, at + _LONGEST_WORD) + 1):
                for form, extra in ((self._lower, 0.0), (self._plain, join)):
                    word = self._words.get(form[at:end])
                    if word is not None:
                        reach(end, here + word + extra + (0.0 if value[at:end].islower() else join))
            if date := _DATE.match(value, at):
                reach(date.end(), here + math.log10(365 * 130 if date.end() - at > 4 else 130))
            for unit, run in self._repeats.items():
                end = at + unit + run[min(at + unit, size)]
                if end - at >= max(3, 2 * unit):
                    reach(end, here + unit * alphabet + math.log10(end - at))
            # A part that begins inside a walk and leaves it can only begin near its end.
            last = at + 1 + self._walks[at + 1]
            for end in range(max(at + 3, last - _LONGEST_WORD), last + 1):
                reach(end, here + math.log10(len(_NEXT) * (end - at)))
        return best.get(size, 0.0)


def guess_cost(value: str, words: Mapping[str, float] = _PASSWORD_WORDS) -> float:
    """Log10 of the guesses needed for ``value``."""
    return Guesser(value, words).cost()


def _may_be_secret(link: str, text: str, start: int, end: int) -> bool:
    """Whether a hinted value can be one at all.

    Without a colon or equals sign the hint may be plain prose (``login information``,
    ``pass responsibilities on``) or name a page, so the value must hold a digit
    and be no address.
    """
    return link.strip() in (":", "=") or (_DIGIT.search(text, start, end) is not None
                                          and text.find("://", start, end) < 0)


def find_secrets(text: str | None, words: Mapping[str, float] = _PASSWORD_WORDS) -> list[tuple[int, int, str, int]]:
    """Secrets as (start, end, kind, start of the value), by start, then kind.

    Positions count code points, ends exclusive.  A hinted value is reported
    beside a secret of a fixed form only if it holds more than that.  NULL holds none.
    """
    if not text:
        return []
    found = [(m.start(), m.end(), ASSIGN, m.start(1)) for m in _ASSIGN.finditer(text)
             if m.end(1) - m.start(1) >= 8]
    for kind, pattern in ((ACCESS, _ACCESS), (HEX, _HEX)):
        found += [(m.start(), m.end(), kind, m.start()) for m in pattern.finditer(text)]
    fixed = {kind: [s[:2] for s in found if s[2] == kind] for kind in (ASSIGN, ACCESS, HEX)}
    at, run, guesser = 0, (0, 0), None  # run: the latest value whose endings were judged
    while m := _HINT.search(text, at):
        at = m.end(1)  # What is no secret may hold the next hint.
        start, end = m.span(m.lastindex)
        if m.lastindex == _BARE:
            end = run[1] if run[0] <= start < run[1] and end <= run[1] else _SPACE.search(text, end).start()
        # Spans of one kind don't overlap, so only the last one before the value can hold its start.
        before = [spans[i - 1] for spans in fixed.values() if (i := bisect_right(spans, (start, math.inf)))]
        known = any(start < b and _CLOSED.match(text, b, max(b, end)).end() >= end for _, b in before)
        if known or not _may_be_secret(m[2], text, start, end):
            continue
        if guesser is None or run[1] != end or start < run[0]:
            run, guesser = (start, end), Guesser(text[start:end], words)
        if guesser.cost(start - run[0], HARD_TO_GUESS) >= HARD_TO_GUESS:
            found.append((start, end, GUESS, start))
            at = end
    return sorted(found, key=lambda s: (s[0], _ORDER[s[2]]))


def listed(spans: list[tuple[int, int, str, int]]) -> str:
    """``kind:start:end`` of each span, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind, _ in spans)


def redacted(text: str | None, words: Mapping[str, float] = _PASSWORD_WORDS, mark: str = "[secret]") -> str | None:
    """The text with the value of every secret replaced by ``mark``.

    An assigned value goes to its end, also where symbols follow its plain part.
    """
    out, at = [], 0
    for _, end, kind, value in find_secrets(text, words):
        if kind == ASSIGN and (rest := _REST.match(text, end)[0]).strip(_CLOSING):
            end += len(rest)
        if value >= at:
            out += [text[at:value], mark]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def corpus_words(docs: DataFrame, text_col: str = "text") -> dict[str, float]:
    """Guessing costs of the words in most documents, behind those people put into passwords.

    Only ``CORPUS_WORDS`` words reach the driver, at any corpus size.
    """
    words = F.array_distinct(F.split(F.lower(text_col), "[^a-z]+"))
    sizes = F.length("word").between(_SHORTEST_WORD, _LONGEST_WORD)
    common = (docs.select(F.explode(words).alias("word")).where(sizes).groupBy("word").count()
              .where("count > 1").orderBy(F.desc("count"), "word").limit(CORPUS_WORDS).collect())
    return word_costs([*WORDS, *(r["word"] for r in common)])


def secret_spans(text: Column, words: Mapping[str, float] = _PASSWORD_WORDS) -> Column:
    """Struct column with the counts by kind, a digest of the fixed forms, and all spans."""

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string, "
                  "n_guess long")
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for spans in (find_secrets(t, words) for t in batch):
                kinds = [s[2] for s in spans]
                base = listed([s for s in spans if s[2] != GUESS])
                rows.append((kinds.count(ASSIGN), kinds.count(ACCESS), kinds.count(HEX),
                             hashlib.sha256(base.encode()).hexdigest(), listed(spans),
                             kinds.count(GUESS)))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256",
                                              "spans", "n_guess"])

    return scan(text)


def without_secrets(text: Column, words: Mapping[str, float] = _PASSWORD_WORDS) -> Column:
    """Column of the text with secret values replaced; NULL stays NULL."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([redacted(t, words) for t in texts], dtype=object)

    return clean(text)


def scan_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets in every document's text."""
    docs = corpus_table(spark, sf_dir, "documents")
    found = secret_spans(F.col("text"), corpus_words(docs))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
