"""Find credentials in source code, configuration and prose.

Texts are lexed into pairs of a name and a literal, in the common syntaxes of
assignments, mappings and environment files.  A constant's literal is carried
to the names it is assigned to later, so ``KEY = "..."; password = KEY`` marks
the literal.  A literal counts by how sensitive the name is that it ends up
under and by how much it looks like a credential.  Fixed shapes (assignments to
the plainest names, access-key ids and long hexadecimal runs) always count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kinds in the order in which spans of one start are listed.
SHAPES = ("assign", "access", "hex")
KINDS = (*SHAPES, "literal")

PLACEHOLDER = "[secret]"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

# One type as in "name: type = value", its parameters in brackets.
_TYPE = r"""(?:&'\w+[ \t]+)?[\w.&*?]++(?:[<\[][\w.,|&*? \t<>\[\]]{0,100}[>\]])?"""
_NAME = re.compile(
    r"""(?<![\w.-])(?P<name>[A-Za-z_][\w.-]*+)(?:"""
    rf"""(?:[ \t]*+:[ \t]*+(?P<type>{_TYPE}(?:[ \t]*+\|[ \t]*+{_TYPE})*+)|[ \t]++(?P<plain>string))[ \t]*+=(?![=>])"""
    r"""|["'\]]*+[ \t]*+(?::=|=>|[:=]))[ \t]*+""")
# Literals of one or several lines, with the letters that some languages put before them.
_QUOTED = re.compile(
    r"""(?:[rRbBfFuU]{1,2}(?=["']))?(?:"{3}((?:[^"\\]|\\[\s\S]|"(?!""))*+)"{3}|'{3}((?:[^'\\]|\\[\s\S]|'(?!''))*+)'{3}"""
    r"""|"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)')""")
_JOINED = re.compile(r"[ \t]*+\+[ \t]*+(?=[\w\"'$])")
_BARE = re.compile(r"""[^\s"',;#(){}\[\]]*+""")
_REFERENCE = re.compile(r"\$?\{?([A-Za-z_][\w.-]*)\}?")
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# Literals that get their name from what stands around them.
_SETTER = re.compile(r"""(?<![A-Za-z0-9])set_?(?P<name>[A-Za-z]\w*+)\(\s*+(["'])(?P<literal>(?:(?!\2)[^\\\n]|\\.)*+)\2\s*+\)""")
_ATTRIBUTE = re.compile(
    r"""(?<!\w)(?:key|name)\s*+=\s*+(["'])(?P<name>[\w.-]++)\1\s++value\s*+=\s*+(["'])(?P<literal>(?:(?!\3)[^\n])*+)\3""")
_HEADER = re.compile(r"""(?i)authorization["']?\s*+[:=]\s*+["']?(?P<name>bearer|basic)[ \t]++(?P<literal>[\w.~+/=-]++)""", re.ASCII)
_ADDRESS = re.compile(r"""://[^\s/:@"'<>]*+:(?P<literal>[^\s/@"'<>]++)@""")

# How surely a name with this part holds a credential.
SENSITIVE_PARTS = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.9, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "auth": 0.6, "bearer": 0.8,
}
# "key" alone names many things; with one of these before it, a credential.
KEY_OWNERS = frozenset(("api", "access", "private", "signing", "encryption", "master", "account"))
STAND_INS = re.compile(r"(?i)example|changeme|placeholder|your[_-]|xxx+|\*\*\*+|dummy|<|\$\{|^(?:none|null|true|false)$")

_TEMPLATE = re.compile(r"\{+[ \t]*+[A-Za-z_][\w.]*+[ \t]*+\}+")
# Words of a message about a password, which a passphrase of random words lacks.
MESSAGE_WORDS = frozenset("a an and are at be can cannot enter field for forgot from has in invalid is it least missing must "
                          "new no not of on or password passphrase please required reset secret the this to token your".split())

# As many characters tell how strong a literal is, however long it is.
JUDGED_CHARS = 1024

SPAN_TYPE = "kind string, start long, end long, value_start long, value_end long, score double"


def name_sensitivity(name: str) -> float:
    parts = [p.lower() for p in _NAME_PART.findall(name)]
    owned = any(b == "key" and a in KEY_OWNERS for a, b in zip(parts, parts[1:]))
    return max([1.0 if owned else 0.0, *(SENSITIVE_PARTS.get(p, 0.0) for p in parts)])


def is_passphrase(literal: str) -> bool:
    """Four or more plain words that say nothing about passwords."""
    words = literal.split(" ")
    return len(words) >= 4 and all(w.isalnum() and w.islower() and len(w) > 2 for w in words) and MESSAGE_WORDS.isdisjoint(words)


def literal_strength(literal: str) -> float:
    """0 for a stand-in, a message or a plain word, up to 1 for a long mixed
    string.  What a template fills in later doesn't count."""
    if is_passphrase(literal):
        return 0.6
    literal = _TEMPLATE.sub("", literal)
    if len(literal) < 8 or " " in literal or STAND_INS.search(literal):
        return 0.0
    classes = sum(any(test(c) for c in literal) for test in (str.isdigit, str.islower, str.isupper)) \
        + any(not c.isalnum() for c in literal)
    variety = len(set(literal)) / min(len(literal), 16)
    return min(1.0, variety) * (0.3 if classes == 1 else 0.8 if classes == 2 else 1.0)


def name_literal_pairs(text: str) -> Iterator[tuple[str, int, int]]:
    """(name, start, end) of every literal with each name it is assigned to,
    directly or through constants; of literals joined by ``+``, each.  What looks like a type and what stands in an
    unquoted value is searched for further pairs."""
    constants: dict[str, tuple[int, int]] = {}
    at = bare_end = type_end = 0
    while pair := _NAME.search(text, at):
        name, start = pair["name"], pair.end()
        if quoted := _QUOTED.match(text, start):
            span, at = quoted.span(quoted.lastindex), quoted.end()
        else:
            if start >= bare_end:
                bare_end = _BARE.match(text, start).end()
            span, at = (start, bare_end), start
            if reference := _REFERENCE.fullmatch(text, *span):
                span = constants.get(reference[1], span)
        # A type is no constant, but "env: KEY=value" looks like one.
        if pair.start() >= type_end or name.isupper():
            constants[name] = span
        if pair.lastgroup in ("type", "plain"):
            at, type_end = pair.span(pair.lastgroup)
        if span[0] < span[1]:
            yield name, *span
        end = quoted.end() if quoted else bare_end
        while joined := _JOINED.match(text, end):
            if part := _QUOTED.match(text, joined.end()):
                yield name, *part.span(part.lastindex)
            elif (part := _REFERENCE.match(text, joined.end())) and part[1] in constants:
                yield name, *constants[part[1]]
            else:
                break
            end = part.end()


def surrounded_literals(text: str) -> Iterator[tuple[str, int, int]]:
    """(name, start, end) of literals named by a setter, by a neighbouring
    attribute, by an authorization header or by their place in an address."""
    for pattern in (_SETTER, _ATTRIBUTE):
        yield from ((m["name"], *m.span("literal")) for m in pattern.finditer(text))
    yield from (("token", *m.span("literal")) for m in _HEADER.finditer(text))
    if "://" in text:
        yield from (("password", *m.span("literal")) for m in _ADDRESS.finditer(text))


def find_spans(text: str, min_score: float = 0.5) -> list[tuple]:
    """Spans as ``SPAN_TYPE`` says, by start and then kind; code points from 0."""
    spans = []
    assigns = ":" in text or "=" in text
    if assigns:
        spans += [("assign", *m.span(), *m.span(2), 1.0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [("access", *m.span(), *m.span(), 1.0) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [("hex", *m.span(), *m.span(), 1.0) for m in _HEX.finditer(text)]
    if assigns or "(" in text:
        known = {s[3:5] for s in spans}
        best: dict[tuple[int, int], float] = {}
        for name, start, end in chain(name_literal_pairs(text), surrounded_literals(text)):
            if (start, end) not in known and (sensitivity := name_sensitivity(name)):
                score = sensitivity * literal_strength(text[start:min(end, start + JUDGED_CHARS)])
                best[start, end] = max(score, best.get((start, end), 0.0))
        spans += [("literal", *span, *span, score) for span, score in best.items() if score >= min_score]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: Column) -> Column:
    """The secrets of each text: an array of ``SPAN_TYPE``, empty for a null or
    empty text.  ``start`` and ``end`` bound the match, ``value_start`` and
    ``value_end`` the credential in it."""
    names = [field.split()[0] for field in SPAN_TYPE.split(", ")]

    @F.pandas_udf(f"array<struct<{SPAN_TYPE.replace(' ', ':').replace(',:', ',')}>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(names, s)) for s in find_spans(t)] if t else [] for t in texts], dtype=object)

    return scan(text)


def redacted(text: Column) -> Column:
    """Each text with its credentials replaced; a null text stays null."""

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return texts.map(redact_text, na_action="ignore")

    return redact(text)


def redact_text(text: str) -> str:
    parts, done = [], 0
    for start, end in sorted(s[3:5] for s in find_spans(text)):
        if start >= done:
            parts += [text[done:start], PLACEHOLDER]
        done = max(done, end)
    return "".join(parts) + text[done:]


def _of_kind(spans: str, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each shape every document holds, and where all of them stand."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))
    counts = [F.size(_of_kind("found", k)).cast("long").alias(f"n_{k}") for k in SHAPES]
    return found.select("doc_id", *counts, F.sha2(_listed(_of_kind("found", *SHAPES)), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))
